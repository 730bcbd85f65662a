"""The full refresh job and its stages, from raw accounts and transactions to published marts."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType

from spendlink.functions.dates import month_start
from spendlink.functions.expressions import aliased_columns
from spendlink.matching.resolve import resolve_entities
from spendlink.matching.semantic import PairScorer
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.operators.accounts import clean_accounts
from spendlink.operators.enrichment import (
    IS_MANAGED,
    normalize_market,
    stage_accounts,
    stage_transactions,
)
from spendlink.operators.marts import MARTS, SPEND_COLUMNS, build_all_marts
from spendlink.operators.presentation import stack
from spendlink.plans.steps import run_steps
from spendlink.sources.sinks import ensure_table, materialize, overwrite_table
from spendlink.sources.tables import fingerprint_input_files
from spendlink.sources.warehouse import Snapshot, Update, Warehouse

ACCOUNTS_TABLE = "clean_accounts"
MATCHED_TABLE = "match_transactions"
_MONTH_COLUMN = "transaction_month"

Layer = Literal["staging", "marts"]


def write_accounts(update: Update, raw_accounts: DataFrame) -> int:
    """Clean the CRM export and overwrite the accounts table."""
    return update.replace(ACCOUNTS_TABLE, clean_accounts(raw_accounts))


def write_matches(
    update: Update,
    transactions: DataFrame,
    accounts: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
    by_month: bool = False,
) -> int:
    """Overwrite the matched table with every transaction and its ``crm_id``, and return the number of rows written.

    See ``overwrite_matched_table`` for ``by_month``.
    """
    ensure_matched_table(update, transactions)
    return overwrite_matched_table(
        update,
        resolve_entities(transactions, accounts, vectors, settings, scorer),
        by_month,
    )


def ensure_matched_table(update: Update, transactions: DataFrame) -> None:
    """Create the matched table or evolve its schema for ``transactions``, so type conflicts fail before matching."""
    ensure_table(
        update,
        MATCHED_TABLE,
        normalize_market(transactions.drop("crm_id")).schema,
        {"crm_id": StringType()},
    )


def overwrite_matched_table(
    update: Update, matched: DataFrame, by_month: bool = False
) -> int:
    """Replace all rows of the matched table.

    Once written with ``by_month``, the table stays partitioned. It then has the ``transaction_month`` column, which
    enables partition pruning, and ``backfilled``, which flags rows rematched since this overwrite.
    """
    if not (by_month or is_partitioned_by_month(update.preview())):
        return overwrite_table(update, MATCHED_TABLE, matched)
    matched_with_month = matched.withColumns(
        {_MONTH_COLUMN: expr(month_start("txn_date")), "backfilled": lit(False)}
    )
    update.declare(MATCHED_TABLE, matched_with_month.schema)
    return overwrite_table(update, MATCHED_TABLE, matched_with_month, _MONTH_COLUMN)


def is_partitioned_by_month(snapshot: Snapshot) -> bool:
    return (
        MATCHED_TABLE in snapshot.tables
        and snapshot.tables[MATCHED_TABLE].partition_by == _MONTH_COLUMN
    )


def write_marts(
    update: Update,
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: date | None = None,
    marts: Sequence[str] = MARTS,
    layers: Sequence[Layer] = ("staging", "marts"),
) -> dict[str, int]:
    """Materialize the staging models as temporary views and the selected marts as tables.

    Transactions with a ``crm_id`` keep it, and others are linked by clean name. The enriched rows are never published.
    """
    staged = stage_transactions(transactions)
    if "staging" in layers:
        materialize(staged, "staged_transactions", "view")
        materialize(stage_accounts(accounts), "staged_accounts", "view")
    if "marts" not in layers:
        return {}
    return update.replace_all(build_all_marts(staged, accounts, as_of, marts))


def full_refresh(
    warehouse: Warehouse,
    raw_accounts: DataFrame,
    transactions: DataFrame,
    vectors: VectorSource | None = None,
    as_of: date | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
    resume: bool = True,
    by_month: bool = False,
) -> Snapshot:
    """Clean and key the accounts, match the transactions, and build the marts, publishing each stage on completion.

    Each stage is committed atomically with its completion marker. If the previous refresh was interrupted and had
    the same input files, report date and settings, this run resumes after its last completed stage. Disable ``resume``
    if anything else has changed, such as a model or a source that is not file-based.
    """
    as_of = as_of or date.today()
    sources = [
        source
        for source in (raw_accounts, transactions, vectors)
        if isinstance(source, DataFrame)
    ]
    stages = {
        "clean": lambda update: write_accounts(update, raw_accounts),
        "match": lambda update: write_matches(
            update,
            transactions,
            update.before.read(ACCOUNTS_TABLE),
            vectors,
            settings,
            scorer,
            by_month,
        ),
        "model": lambda update: write_marts(
            update,
            update.before.read(MATCHED_TABLE),
            update.before.read(ACCOUNTS_TABLE),
            as_of,
        ),
    }
    run_steps(
        warehouse,
        "full_refresh",
        stages,
        (fingerprint_input_files(sources), as_of, settings, by_month),
        resume,
    )
    return warehouse.snapshot()


def mart_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, total spend and date range of each published mart."""

    def compute_totals(mart: str) -> DataFrame:
        first_date_column = last_date_column = "transaction_month"
        if mart == "merchant_lifecycle":
            first_date_column = "first_transaction_date"
            last_date_column = "last_transaction_date"
        spend_expr = f"sum({SPEND_COLUMNS[mart]})"
        return snapshot.read(mart).agg(
            *aliased_columns(
                row_count="count(*)",
                spend_total=spend_expr,
                first_date=f"min({first_date_column})",
                last_date=f"max({last_date_column})",
            )
        )

    return stack(
        {mart: compute_totals(mart) for mart in MARTS if mart in snapshot.tables},
        "mart",
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, total and managed total of each full refresh table, for cross-table reconciliation."""
    amount_columns = {ACCOUNTS_TABLE: "acv", MATCHED_TABLE: "spend", **SPEND_COLUMNS}
    managed_exprs = {
        ACCOUNTS_TABLE: "sum(acv) FILTER (WHERE id IS NOT NULL)",
        MATCHED_TABLE: "sum(spend) FILTER (WHERE crm_id IS NOT NULL)",
        "owner_performance": f"sum(total_spend) FILTER (WHERE {IS_MANAGED})",
        "ownership_penetration": "sum(managed_spend)",
        "merchant_lifecycle": f"sum(total_lifetime_spend) FILTER (WHERE {IS_MANAGED})",
        "conversion_lift": "sum(total_monthly_spend) FILTER (WHERE months_from_conversion >= 0)",
    }

    def compute_totals(table: str) -> DataFrame:
        measures = aliased_columns(
            row_count="count(*)",
            total=f"sum({amount_columns[table]})",
            managed_total=managed_exprs[table],
        )
        return snapshot.read(table).agg(*measures)

    return stack(
        {table: compute_totals(table) for table in amount_columns}, "table_name"
    )
