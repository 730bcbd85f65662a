"""Stage transactions and accounts, and enrich each transaction with its account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.functions.names import clean_name
from spendlink.operators.joins import Lookup, lookup_join
from spendlink.schemas import ACCOUNT_COLUMNS, PURCHASES

IS_MANAGED = "ownership_status = 'Managed'"
IS_UNMANAGED = "ownership_status = 'Unmanaged'"

# Account columns added to enriched transactions, and the subset used by the marts.
ACCOUNT_DETAIL_COLUMNS = (
    "crm_id",
    "company_name",
    "crm_region",
    "crm_market",
    "account_owner",
    "crm_status",
    "account_status",
    "acv",
    "tenure_months",
    "last_contacted",
)
MART_DETAIL_COLUMNS = ("crm_id", "account_owner", "acv", "tenure_months")

NAME_KEYS = ("transaction_market", "merchant_name")

# Staging prefixes these columns to avoid name collisions when accounts are joined to transactions.
STAGED_ACCOUNT_RENAMES = {
    column: f"crm_{column}" for column in ("id", "region", "market", "status")
}
STAGED_TRANSACTION_RENAMES = {
    column: f"transaction_{column}" for column in ("market", "region")
}


def normalize_market(df: DataFrame, column: str = "market") -> DataFrame:
    """Upper-case the market. Whitespace is not trimmed, so a padded value counts as a different market."""
    return df.withColumn(column, expr(f"upper(string({quoted(column)}))"))


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """Select the columns used by the models, prefixing market and region with ``transaction_``.

    ``txn_id`` and ``crm_id`` are optional, and ``date`` is used if there is no ``txn_date`` column.
    """
    input_columns = {column.lower() for column in transactions.columns}
    if "txn_date" not in input_columns:
        transactions = transactions.withColumnRenamed("date", "txn_date")
    columns = [
        name
        for name in (*PURCHASES.names, "crm_id")
        if name in input_columns or name not in ("txn_id", "crm_id")
    ]
    staged = normalize_market(transactions.selectExpr(*columns))
    return staged.withColumnsRenamed(STAGED_TRANSACTION_RENAMES)


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """Select the cleaned account columns, prefixing id, region, market and status with ``crm_``."""
    return accounts.select("id", *ACCOUNT_COLUMNS).withColumnsRenamed(
        STAGED_ACCOUNT_RENAMES
    )


def flag_ownership(df: DataFrame) -> DataFrame:
    """Add ``ownership_status``: Managed for any non-null ``crm_id``, even one without an account or owner."""
    return df.withColumn(
        "ownership_status", expr("IF(crm_id IS NULL, 'Unmanaged', 'Managed')")
    )


class CleanNameLinker:
    """Matches rows to accounts on ``transaction_market`` and the cleaned ``merchant_name``.

    If several accounts match, an exact name match takes precedence, then the name that sorts first. Both lookups are
    deduplicated to one account per join key, so spelling variants on both sides cannot cause a join fan-out.
    """

    def __init__(
        self,
        accounts: DataFrame,
        detail_columns: Sequence[str] = ACCOUNT_DETAIL_COLUMNS,
    ):
        candidates = (
            stage_accounts(accounts)
            .filter("company_name IS NOT NULL AND crm_market IS NOT NULL")
            .selectExpr(
                "upper(crm_market) AS transaction_market",
                "company_name",
                f"{_account_struct_expr(detail_columns)} AS account",
            )
        )
        by_clean_name = candidates.groupBy(
            "transaction_market",
            *aliased_columns(clean_name=clean_name("company_name")),
        )
        by_name = candidates.groupBy(
            "transaction_market", *aliased_columns(merchant_name="company_name")
        )
        self._details = detail_columns
        self._identical = Lookup(
            by_name.agg(*aliased_columns(identical="min(account)")),
            NAME_KEYS,
            trust_estimate=True,
        )
        self._alike = Lookup(
            by_clean_name.agg(*aliased_columns(alike="min(account)")),
            ["transaction_market", "clean_name"],
            trust_estimate=True,
        )

    def link(self, df: DataFrame) -> DataFrame:
        """Add the account detail columns (null for unmatched rows) and ``ownership_status``."""
        cleaned = df.withColumn("clean_name", expr(clean_name("merchant_name")))
        linked = self._alike.join(self._identical.join(cleaned))
        resolved = linked.withColumn(
            "account", expr("IF(clean_name != '', coalesce(identical, alike), NULL)")
        )
        return flag_ownership(
            resolved.selectExpr(
                *map(quoted, df.columns), *(f"account.{c}" for c in self._details)
            )
        )


def _account_struct_expr(detail_columns: Sequence[str]) -> str:
    """Return SQL for a struct of the detail columns that sorts by company name."""
    return f"struct({', '.join(dict.fromkeys(['company_name', *detail_columns]))})"


def roll_up(staged: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate staged transactions, or a finer rollup, by ``keys`` and the join keys to enrich fewer rows."""
    join_keys = [
        column for column in (*NAME_KEYS, "crm_id") if column in staged.columns
    ]
    aggregations = aliased_columns(
        spend="sum(spend)",
        transaction_rows="sum(transaction_rows)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )
    return ensure_rollup_measures(staged).groupBy(*join_keys, *keys).agg(*aggregations)


def _is_rolled_up(df: DataFrame) -> bool:
    return "transaction_rows" in df.columns


def ensure_rollup_measures(df: DataFrame) -> DataFrame:
    """Add the ``roll_up`` measures to transaction-level rows. Aggregated input is returned unchanged."""
    if _is_rolled_up(df):
        return df
    return df.selectExpr(
        "*", "1L AS transaction_rows", "txn_date AS first_date", "txn_date AS last_date"
    )


def enrich_from_links(
    staged: DataFrame,
    linked: DataFrame,
    detail_columns: Sequence[str] = ACCOUNT_DETAIL_COLUMNS,
) -> DataFrame:
    """Enrich staged transactions using the name-to-account matches in ``linked``."""
    links = (
        linked.filter("crm_id IS NOT NULL")
        .select(*NAME_KEYS, *detail_columns)
        .distinct()
    )
    enriched = lookup_join(staged, links, NAME_KEYS, rescan=True, trust_estimate=True)
    return flag_ownership(
        enriched.selectExpr(*map(quoted, staged.columns), *detail_columns)
    )


def enrich_transactions(
    staged: DataFrame,
    accounts: DataFrame,
    detail_columns: Sequence[str] = ACCOUNT_DETAIL_COLUMNS,
    saved: bool = False,
) -> DataFrame:
    """Add account ``detail_columns`` and ``ownership_status`` to staged transactions. Every mart builds on this.

    Matched transactions are joined on ``crm_id``. If accounts share an id, the one in the transaction's market takes
    precedence, and rows are never duplicated. Transactions without that column are matched by ``CleanNameLinker``,
    once per distinct name. ``staged`` may also be the output of ``roll_up``, which is scanned only once unless
    ``saved`` marks it as already materialized.
    """
    rescan = saved or not _is_rolled_up(staged)
    if "crm_id" not in staged.columns:
        if not rescan:
            return CleanNameLinker(accounts, detail_columns).link(staged)
        names = staged.select(*NAME_KEYS).dropna().distinct()
        return enrich_from_links(
            staged,
            CleanNameLinker(accounts, detail_columns).link(names),
            detail_columns,
        )
    added_columns = [column for column in detail_columns if column != "crm_id"]
    accounts_by_id = (
        stage_accounts(accounts)
        .filter("crm_id IS NOT NULL")
        .groupBy("crm_id", *aliased_columns(market="upper(crm_market)"))
        .agg(*aliased_columns(account=f"min({_account_struct_expr(added_columns)})"))
        .groupBy("crm_id")
        .agg(
            *aliased_columns(
                holders="sort_array(collect_list(struct(account, market)))"
            )
        )
    )
    account_index = "greatest(array_position(holders.market, transaction_market), 1)"
    linked = lookup_join(
        staged, accounts_by_id, ["crm_id"], rescan=rescan, trust_estimate=True
    )
    resolved = linked.withColumn(
        "account", expr(f"element_at(holders, int({account_index})).account")
    )
    return flag_ownership(
        resolved.selectExpr(
            *map(quoted, staged.columns),
            *(f"account.{column}" for column in added_columns),
        )
    )


def find_changed_links(
    staged: DataFrame, old_accounts: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Return the merchant names, with their spend, that gain, lose or change accounts between two CRM snapshots."""
    aggregations = aliased_columns(
        transaction_rows="count(*)", total_spend="sum(spend)"
    )
    names = staged.dropna(subset=list(NAME_KEYS)).groupBy(*NAME_KEYS).agg(*aggregations)
    for snapshot, accounts in (("old", old_accounts), ("new", new_accounts)):
        linked = CleanNameLinker(accounts, ["company_name", "crm_id"]).link(names)
        names = linked.withColumnsRenamed(
            {"company_name": f"{snapshot}_company", "crm_id": f"{snapshot}_crm_id"}
        )
    return names.filter(
        "NOT (old_company <=> new_company AND old_crm_id <=> new_crm_id)"
    ).selectExpr(
        "transaction_market AS market",
        "merchant_name",
        "old_company",
        "old_crm_id",
        "new_company",
        "new_crm_id",
        "IF(old_company IS NULL, 'gained', IF(new_company IS NULL, 'lost', 'moved')) AS link_change",
        "transaction_rows",
        "total_spend",
    )
