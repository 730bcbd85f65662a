"""End-to-end jobs that write tables: ingestion, cleaning, matching, marts, exports and incremental updates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import reverse

from spendlink.functions.dates import timestamp_literal
from spendlink.matching.blocks import get_linkable_accounts
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import TRIGRAM_ENCODER, TableEncoder
from spendlink.operators.changes import apply_changes
from spendlink.operators.presentation import stack
from spendlink.plans import (
    backfill,
    corrections,
    deliveries,
    incremental,
    loads,
    publication,
    refresh,
    whole_flow,
)
from spendlink.plans.vector_store import VECTOR_TABLE, VectorStore
from spendlink.queries.inputs import REPORT_DATE, Inputs, create_scratch_warehouse
from spendlink.sources.checkpoints import checkpoint, checkpoint_all
from spendlink.sources.warehouse import get_persistent_root

# Cutoff timestamps that split the input of the incremental queries into an earlier and a later batch.
MID_YEAR = datetime(2025, 7, 1)
LAST_MONTH = datetime(2025, 12, 1)


def _run_feed_load(
    spark: SparkSession, feed: loads.Feed, lines: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    loads.load_lines(warehouse, feed, lines)
    return loads.read_load_outcomes(warehouse.snapshot(), feed).drop(
        "file_name", "line_no"
    )


def load_crm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account export and return one row per line, with its parsed values or rejection reason."""
    return _run_feed_load(
        spark, loads.ACCOUNT_FEED, Inputs(spark, folder).read("crm_export_lines")
    )


def load_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transaction export and return one row per line, with its parsed values or rejection reason."""
    return _run_feed_load(
        spark, loads.TRANSACTION_FEED, Inputs(spark, folder).read("txn_export_lines")
    )


def clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the most complete CRM record for each company, with a hashed surrogate key."""
    with create_scratch_warehouse(spark).update() as update:
        refresh.write_accounts(update, Inputs(spark, folder).raw_accounts())
    return update.preview().read(refresh.ACCOUNTS_TABLE)


def match_transactions(
    spark: SparkSession, folder: str, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish every transaction with its account ID, resolved by fuzzy matching with a vector search fallback."""
    inputs = Inputs(spark, folder)
    transactions = inputs.read("merchant_transactions", extra_columns=True)
    with create_scratch_warehouse(spark).update() as update:
        refresh.write_matches(
            update, transactions, inputs.accounts(), inputs.vectors(), settings
        )
    return update.preview().read(refresh.MATCHED_TABLE)


def build_marts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish the four marts and return the row count, spend and date range of each."""
    inputs = Inputs(spark, folder)
    with create_scratch_warehouse(spark).update() as update:
        refresh.write_marts(update, inputs.transactions(), inputs.accounts(), as_of)
    return refresh.mart_totals(update.preview())


def full_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean, match and build the marts in one run, and return control totals for the six published tables."""
    inputs = Inputs(spark, folder)
    transactions = inputs.read("merchant_transactions", extra_columns=True)
    snapshot = refresh.full_refresh(
        create_scratch_warehouse(spark),
        inputs.raw_accounts(),
        transactions,
        inputs.vectors(),
        as_of,
        settings,
    )
    return refresh.control_totals(snapshot)


def publish_catalog(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    layers: publication.LayerSchemas = publication.LayerSchemas(),
    root: str | None = None,
) -> DataFrame:
    """Refresh persistent tables from catalog source tables, using one schema per layer, and list every published column."""
    inputs = Inputs(spark, folder)
    sources = publication.SourceTables(
        *map(
            inputs.register,
            ("raw_crm_accounts", "merchant_transactions", "name_vectors"),
        )
    )
    root = root or get_persistent_root(spark, inputs.own_name(layers.public))
    publication.publish_catalog(spark, sources, root, layers, as_of)
    return checkpoint(publication.column_inventory(spark, layers))


def files_to_dashboards(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the export files into the raw tables, run a full refresh and return all metrics for the three dashboards."""
    inputs = Inputs(spark, folder)
    accounts = whole_flow.Intake(inputs.raw_accounts(), inputs.read("crm_export_lines"))
    transactions = whole_flow.Intake(
        inputs.transactions(), inputs.read("txn_export_lines")
    )
    warehouse = inputs.new_warehouse("dashboards")
    snapshot = whole_flow.run_pipeline(
        warehouse, accounts, transactions, inputs.vectors(), as_of, settings
    )
    return deliveries.unpivot_dashboard_metrics(snapshot)


def backfill_matched_months(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 1, 1),
    last: date = REPORT_DATE,
) -> DataFrame:
    """Write matched transactions partitioned by month, then backfill a range of months using the updated accounts."""
    inputs = Inputs(spark, folder)
    warehouse, (accounts, vectors) = inputs.new_warehouse("months"), checkpoint_all(
        inputs.accounts(), inputs.vectors()
    )
    with warehouse.update() as update:
        refresh.write_matches(
            update, inputs.transactions(), accounts, vectors, by_month=True
        )
    updated_accounts = apply_changes(accounts, inputs.read("crm_account_changes"))
    backfill.backfill_months(warehouse, updated_accounts, first, last, vectors)
    columns = update.tables[refresh.MATCHED_TABLE].columns.names
    return spark.table(warehouse.catalog_name(refresh.MATCHED_TABLE)).select(columns)


def refresh_vector_store(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the vector store in three runs: names loaded before mid-year, later names, then all names with a new model."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    # Simulate a new model version by reversing the trigram embeddings.
    v2_encoder = TableEncoder(
        lambda names: TRIGRAM_ENCODER.embed(names).withColumn(
            "embedding", reverse("embedding")
        )
    )
    runs = [
        ("v1", TRIGRAM_ENCODER, f"loaded_at < {timestamp_literal(MID_YEAR)}"),
        ("v1", TRIGRAM_ENCODER, "true"),
        ("v2", v2_encoder, "true"),
    ]
    for run_number, (model, encoder, batch_filter) in enumerate(runs, 1):
        merchants = (
            inputs.transactions()
            .filter(batch_filter)
            .selectExpr("merchant_name AS name")
        )
        names = merchants.union(inputs.raw_accounts().select("company_name"))
        VectorStore(warehouse, model, encoder).refresh(names, "name", run_number)
    return warehouse.read(VECTOR_TABLE)


def apply_match_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Override automatic matches with manual review decisions, and return each name's old link, new link and spend."""
    inputs = Inputs(spark, folder)
    transactions = inputs.read("merchant_transactions", extra_columns=True)
    reviews = inputs.read("match_reviews")
    warehouse = create_scratch_warehouse(spark)
    return corrections.apply_match_reviews(
        warehouse, transactions, inputs.accounts(), reviews, inputs.vectors()
    )


def restate_marts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run a full refresh, apply CRM changes and purchase corrections to the marts, and return the changed rows."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    transactions = inputs.transactions()
    vectors = checkpoint(inputs.vectors())
    refresh.full_refresh(warehouse, inputs.raw_accounts(), transactions, vectors, as_of)
    return corrections.restate_marts(
        warehouse, transactions, inputs.read("crm_account_changes"), vectors, as_of
    )


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export cleaned accounts and linked transactions as CSV, and return the records read back from the export."""
    inputs = Inputs(spark, folder)
    datasets = {
        "accounts": inputs.accounts(),
        "transactions": inputs.enriched().drop("txn_id", "ownership_status"),
    }
    exported = deliveries.export_csv(create_scratch_warehouse(spark), datasets)
    record_expr = "array_join(array(*), '|', '') AS record_text"
    return stack(
        {name: exported.read(name).selectExpr(record_expr) for name in datasets},
        "dataset",
    )


def upsert_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert CRM changes into the cleaned accounts in two batches."""
    inputs = Inputs(spark, folder)
    changes = inputs.read("crm_account_changes")
    return incremental.upsert_accounts(
        create_scratch_warehouse(spark), inputs.accounts(), changes, [MID_YEAR]
    )


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert transactions in two batches, keeping the latest version of each purchase."""
    return incremental.upsert_transactions(
        create_scratch_warehouse(spark),
        Inputs(spark, folder).transactions(),
        [MID_YEAR],
    )


def incremental_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build the name links table incrementally in two runs; the second matches only new names."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    companies = checkpoint(get_linkable_accounts(inputs.accounts()))
    for batch_filter in (
        f"loaded_at < {timestamp_literal(MID_YEAR)}",
        f"loaded_at >= {timestamp_literal(MID_YEAR)}",
    ):
        with warehouse.update() as update:
            incremental.extend_name_links(
                update, inputs.transactions().filter(batch_filter), companies
            )
    return warehouse.read(incremental.NAME_LINKS)


def incremental_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Write the penetration mart, then refresh only the months affected by the latest loads."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    transactions = inputs.transactions()
    accounts = checkpoint(inputs.accounts())
    incremental.refresh_penetration(
        warehouse,
        transactions.filter(f"loaded_at < {timestamp_literal(LAST_MONTH)}"),
        accounts,
    )
    return incremental.refresh_penetration(warehouse, transactions, accounts)
