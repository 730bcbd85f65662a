"""Run the refresh from catalog tables and register the outputs, so reporting tools can query every layer by name."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.functions.expressions import quoted, text_literal
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import get_latest_valid_vectors
from spendlink.operators.enrichment import (
    STAGED_ACCOUNT_RENAMES,
    STAGED_TRANSACTION_RENAMES,
)
from spendlink.operators.marts import MARTS
from spendlink.operators.presentation import union_all
from spendlink.plans.refresh import ACCOUNTS_TABLE, MATCHED_TABLE, full_refresh
from spendlink.schemas import (
    ACCOUNT_COLUMNS,
    NAME_VECTORS,
    PURCHASES,
    RAW_ACCOUNTS,
    TRANSACTIONS,
)
from spendlink.sources.sinks import materialize
from spendlink.sources.tables import read_source
from spendlink.sources.warehouse import View, Warehouse, get_persistent_root

# Staging view name -> (source table, selected columns, column renames).
STAGING_VIEWS = {
    "stg_accounts": (ACCOUNTS_TABLE, ("id", *ACCOUNT_COLUMNS), STAGED_ACCOUNT_RENAMES),
    "stg_transactions": (
        MATCHED_TABLE,
        (*PURCHASES.names[1:], "crm_id"),
        STAGED_TRANSACTION_RENAMES,
    ),
}


@dataclass(frozen=True)
class SourceTables:
    """Qualified source table names. If ``vectors`` is omitted, matching uses the trigram encoder."""

    accounts: str
    transactions: str
    vectors: str | None = None


@dataclass(frozen=True)
class LayerSchemas:
    """The catalog schema of each layer: the cleaned and matched tables, the staging views, and the marts."""

    public: str = "spendlink_public"
    staging: str = "spendlink_staging"
    marts: str = "spendlink_marts"

    def relations(self) -> list[tuple[str, str, str]]:
        """Return the layer, schema and name of every published relation."""
        names_by_layer = {
            "public": (ACCOUNTS_TABLE, MATCHED_TABLE),
            "staging": STAGING_VIEWS,
            "marts": MARTS,
        }
        return [
            (layer, schema, name)
            for layer, schema in vars(self).items()
            for name in names_by_layer[layer]
        ]

    def warehouse(self, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, with each relation mapped to its layer's schema."""
        schemas = {name: schema for _, schema, name in self.relations()}
        return Warehouse(
            spark, root or get_persistent_root(spark, self.public), self.public, schemas
        )


def publish_catalog(
    spark: SparkSession,
    sources: SourceTables,
    root: str | None = None,
    layers: LayerSchemas = LayerSchemas(),
    as_of: date | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> None:
    """Refresh the warehouse at ``root`` from the source tables and register each layer in the catalog.

    The cleaned data, matched data and marts are tables with statistics, and the staging models are views. Their
    files and definitions persist across processes, by default under the path from ``get_persistent_root``. If the
    catalog itself is not persistent, call ``layers.warehouse(spark, root).register()`` to register them again.
    """
    warehouse = layers.warehouse(spark, root)
    accounts = read_source(spark, sources.accounts, RAW_ACCOUNTS)
    transactions = read_source(spark, sources.transactions, TRANSACTIONS)
    vectors = (
        get_latest_valid_vectors(read_source(spark, sources.vectors, NAME_VECTORS))
        if sources.vectors
        else None
    )
    full_refresh(warehouse, accounts, transactions, vectors, as_of, settings)
    publish_staging_views(warehouse)


def publish_staging_views(warehouse: Warehouse) -> None:
    """Create the staging models as persistent views that reflect later data and type changes in their tables."""
    for name, (table, columns, renames) in STAGING_VIEWS.items():
        select_exprs = [
            f"{column} AS {renames.get(column, column)}" for column in columns
        ]
        materialize(View(table, select_exprs), name, "lasting_view", warehouse)


def column_inventory(
    spark: SparkSession, layers: LayerSchemas = LayerSchemas()
) -> DataFrame:
    """Return the data type, row count and null count for each column of every relation published to the catalog."""

    def profile_relation(layer: str, schema: str, name: str) -> DataFrame:
        relation = spark.table(f"{schema}.{name}")
        stats_exprs = ", ".join(
            f"""struct({text_literal(column)} AS column_name, {text_literal(data_type)} AS data_type,
                       count(*) AS row_count, count_if({quoted(column)} IS NULL) AS null_count)"""
            for column, data_type in relation.dtypes
        )
        stats_df = relation.selectExpr(f"array({stats_exprs}) AS columns")
        return stats_df.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS relation_name", "inline(columns)"
        )

    return union_all(profile_relation(*relation) for relation in layers.relations())
