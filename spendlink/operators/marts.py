"""The four marts: owner performance, ownership penetration, merchant lifecycle and conversion lift.

Each takes enriched transactions, or an enriched ``roll_up`` that keeps the mart's keys. Spend is
summed without conversion, including refunds, so it must already be in a single currency.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.dates import (
    ACTIVE_DAYS,
    RISK_DAYS,
    date_literal,
    month_start,
    month_diff,
    recency_label,
)
from spendlink.functions.expressions import aliased_columns, safe_ratio
from spendlink.operators.enrichment import (
    IS_MANAGED,
    MART_DETAIL_COLUMNS,
    IS_UNMANAGED,
    ensure_rollup_measures,
    enrich_from_links,
    enrich_transactions,
    roll_up,
)
from spendlink.operators.filters import drop_null_rows
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint

MARTS = (
    "owner_performance",
    "ownership_penetration",
    "merchant_lifecycle",
    "conversion_lift",
)

PERFORMANCE_KEYS = (
    "transaction_month",
    "ownership_status",
    "transaction_region",
    "merchant_category",
    "account_owner",
)
PENETRATION_KEYS = ("transaction_month", "merchant_category", "transaction_region")
MERCHANT_KEYS = ("merchant_domain", "merchant_name")

# The unique key and spend column of each mart.
MART_KEYS = {
    "owner_performance": PERFORMANCE_KEYS,
    "ownership_penetration": PENETRATION_KEYS,
    "merchant_lifecycle": MERCHANT_KEYS,
    "conversion_lift": (*MERCHANT_KEYS, "transaction_month"),
}
SPEND_COLUMNS = {
    "owner_performance": "total_spend",
    "ownership_penetration": "total_spend",
    "merchant_lifecycle": "total_lifetime_spend",
    "conversion_lift": "total_monthly_spend",
}

# Labels for the months before, of and after a merchant's first managed transaction.
CONVERSION_PERIODS = ("Pre-Conversion", "Conversion Month", "Post-Conversion")

Grain = Literal["domain_name", "domain"]
_GRAIN_KEYS = {"domain_name": MERCHANT_KEYS, "domain": ("merchant_domain",)}


def with_month(df: DataFrame) -> DataFrame:
    """Add ``transaction_month`` (``txn_date`` truncated to the month) unless the column already exists."""
    if "transaction_month" in df.columns:
        return df
    return df.withColumn("transaction_month", expr(month_start("txn_date")))


def roll_up_by_merchant(staged: DataFrame) -> DataFrame:
    """Pre-aggregate transactions to the coarsest grain that supports the per-merchant marts."""
    return roll_up(staged, "merchant_domain", "merchant_category")


def roll_up_by_month(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate to the coarsest grain that supports the monthly marts, plus ``extra_keys``, and checkpoint."""
    return checkpoint(roll_up(with_month(staged), *PENETRATION_KEYS, *extra_keys))


def owner_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate spend, merchant counts, contract value and tenure by month, ownership, region, category and owner.

    Contract value and tenure are weighted by each account's transaction count;
    ``owners.owner_book_of_business`` counts each contract once.
    """
    # Each group is all managed or all unmanaged, so both columns share one distinct count, which avoids an Expand.
    merchant_count_expr = "count(DISTINCT coalesce(crm_id, merchant_name))"
    weighted_avg_template = "sum(double({0}) * transaction_rows) / sum(transaction_rows) FILTER (WHERE {0} IS NOT NULL)"
    return (
        ensure_rollup_measures(with_month(enriched))
        .groupBy(*PERFORMANCE_KEYS)
        .agg(
            *aliased_columns(
                total_spend="sum(spend)",
                unique_managed_merchants=f"IF({IS_MANAGED}, {merchant_count_expr}, 0)",
                unique_unmanaged_merchants=f"IF({IS_UNMANAGED}, {merchant_count_expr}, 0)",
                avg_acv_managed=weighted_avg_template.format("acv"),
                avg_tenure_months_managed=weighted_avg_template.format("tenure_months"),
                total_acv_managed="sum(acv * transaction_rows)",
            )
        )
    )


def spend_by_ownership(enriched: DataFrame) -> DataFrame:
    """Sum spend by month, category, region and ownership status (the penetration mart in long format)."""
    return (
        with_month(enriched)
        .groupBy(*PENETRATION_KEYS, "ownership_status")
        .agg(*aliased_columns(total_spend="sum(spend)"))
    )


def ownership_penetration(enriched: DataFrame) -> DataFrame:
    """Compute the managed share of spend by month, category and region.

    No account columns are required, so the output of ``flag_ownership`` is also valid input.
    """
    return (
        with_month(enriched)
        .groupBy(*PENETRATION_KEYS)
        .agg(
            *aliased_columns(
                managed_spend=f"sum(IF({IS_MANAGED}, spend, 0))",
                unmanaged_spend=f"sum(IF({IS_UNMANAGED}, spend, 0))",
                total_spend="sum(spend)",
            )
        )
        .transform(_with_penetration_rate)
    )


def merge_penetration(parts: DataFrame) -> DataFrame:
    """Re-aggregate a union of partial penetration marts into a single mart."""
    sum_exprs = {
        column: f"sum({column})"
        for column in ("managed_spend", "unmanaged_spend", "total_spend")
    }
    return _with_penetration_rate(
        parts.groupBy(*PENETRATION_KEYS).agg(*aliased_columns(**sum_exprs))
    )


def _with_penetration_rate(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "managed_penetration_rate", expr(safe_ratio("managed_spend", "total_spend"))
    )


def merchant_summary(enriched: DataFrame) -> DataFrame:
    """Compute lifetime totals per domain and name, excluding rows with a null domain.

    Category and owner are the maximum values, not the latest. A merchant is Managed here only if it has an owner;
    ``audits.mart_reconciliation`` reports the resulting differences from the other marts.
    """
    return (
        ensure_rollup_measures(enriched.filter("merchant_domain IS NOT NULL"))
        .groupBy(*MERCHANT_KEYS)
        .agg(
            *aliased_columns(
                merchant_category="max(merchant_category)",
                first_transaction_date="min(first_date)",
                last_transaction_date="max(last_date)",
                total_lifetime_spend="sum(spend)",
                total_transactions="sum(transaction_rows)",
                account_owner="max(account_owner)",
            )
        )
        .withColumn(
            "ownership_status",
            expr("IF(account_owner IS NULL, 'Unmanaged', 'Managed')"),
        )
    )


def merge_merchant_summaries(parts: DataFrame) -> DataFrame:
    """Re-aggregate a union of partial ``merchant_summary`` results into a single summary."""
    column_mapping = {
        "first_transaction_date": "first_date",
        "last_transaction_date": "last_date",
        "total_lifetime_spend": "spend",
        "total_transactions": "transaction_rows",
    }
    return merchant_summary(parts.withColumnsRenamed(column_mapping))


def with_recency_status(
    merchants: DataFrame,
    as_of: date | None = None,
    active_days: int = ACTIVE_DAYS,
    risk_days: int = RISK_DAYS,
) -> DataFrame:
    """Add the days from ``last_transaction_date`` to ``as_of`` (today by default) and the resulting merchant status."""
    return merchants.selectExpr("*", *recency_exprs(as_of, active_days, risk_days))


def recency_exprs(
    as_of: date | None, active_days: int = ACTIVE_DAYS, risk_days: int = RISK_DAYS
) -> list[str]:
    """Return SQL expressions for the two columns that ``with_recency_status`` adds."""
    days_expr = f"datediff({date_literal(as_of)}, last_transaction_date)"
    status_expr = recency_label(days_expr, active_days, risk_days)
    return [
        f"{days_expr} AS days_since_last_transaction",
        f"{status_expr} AS merchant_status",
    ]


def merchant_lifecycle(enriched: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each merchant's lifetime spend, recency and status (Active, At Risk or Churned)."""
    return with_recency_status(merchant_summary(enriched), as_of)


def merchant_first_dates(
    enriched: DataFrame, grain: Grain = "domain_name"
) -> DataFrame:
    """Return each merchant's first transaction date, first managed transaction date and maximum ``account_owner``."""
    return (
        ensure_rollup_measures(enriched.filter("merchant_domain IS NOT NULL"))
        .groupBy(*_GRAIN_KEYS[grain])
        .agg(
            *aliased_columns(
                first_transaction_date="min(first_date)",
                first_managed_date=f"min(IF({IS_MANAGED}, first_date, NULL))",
                converting_account_owner="max(account_owner)",
            )
        )
    )


def monthly_domain_spend(transactions: DataFrame) -> DataFrame:
    """Sum spend per domain and month across all names, markets and statuses. No account columns are required."""
    df = with_month(transactions)
    return df.groupBy("merchant_domain", "transaction_month").agg(
        *aliased_columns(total_monthly_spend="sum(spend)")
    )


def join_conversion_timeline(
    monthly_spend: DataFrame, first_dates: DataFrame
) -> DataFrame:
    """Join each converted merchant to its domain's monthly spend.

    Monthly spend is collected into one array per domain, bounded by the number of months. This allows a lookup join,
    which avoids skew when a single domain accounts for a large share of all merchant names.
    """
    timelines = (
        monthly_spend.filter(
            "merchant_domain IS NOT NULL AND transaction_month IS NOT NULL"
        )
        .groupBy("merchant_domain")
        .agg(
            *aliased_columns(
                timeline="collect_list(struct(transaction_month, total_monthly_spend))"
            )
        )
    )
    converted = drop_null_rows(first_dates, ["first_managed_date"])
    joined = lookup_join(converted, timelines, ["merchant_domain"], trust_estimate=True)
    return joined.selectExpr(*first_dates.columns, "inline(timeline)")


def apply_conversion_window(timeline: DataFrame, months: int = 12) -> DataFrame:
    """Add the month offset from conversion and its period label, keeping rows within ``months`` on either side."""
    offset_expr = month_diff("first_managed_date", "transaction_month")
    period_expr = f"array{CONVERSION_PERIODS}[int(sign({offset_expr})) + 1]"
    labeled = timeline.select(
        "*",
        *aliased_columns(
            months_from_conversion=offset_expr, conversion_period=period_expr
        ),
    )
    return labeled.filter(f"abs(months_from_conversion) <= {months}")


def conversion_lift(
    enriched: DataFrame,
    months: int = 12,
    grain: Grain = "domain_name",
    staged: DataFrame | None = None,
) -> DataFrame:
    """Return each converted merchant's monthly spend around its first managed transaction.

    At the default grain, each converted name variant repeats its domain's spend; ``grain="domain"`` counts it once.
    Monthly spend needs no account data, so it is read from ``staged`` if given; ``enriched`` may then be a roll-up.
    """
    monthly_spend = monthly_domain_spend(enriched if staged is None else staged)
    return apply_conversion_window(
        join_conversion_timeline(monthly_spend, merchant_first_dates(enriched, grain)),
        months,
    ).select(
        *_GRAIN_KEYS[grain],
        "converting_account_owner",
        "transaction_month",
        "first_transaction_date",
        "first_managed_date",
        "total_monthly_spend",
        "months_from_conversion",
        "conversion_period",
    )


def build_all_marts(
    staged: DataFrame,
    accounts: DataFrame,
    as_of: date | None = None,
    mart_names: Sequence[str] = MARTS,
) -> dict[str, DataFrame]:
    """Build the requested marts from shared intermediate results and return them keyed by name.

    Transactions are scanned once into monthly totals that feed all four marts. Names are linked to accounts once, on
    the coarser merchant totals. The penetration mart is aggregated from the performance mart.
    """
    monthly = roll_up_by_month(staged, "merchant_domain")
    merchants = checkpoint(
        enrich_transactions(roll_up_by_merchant(monthly), accounts, MART_DETAIL_COLUMNS)
    )

    @cache
    def build_performance() -> DataFrame:
        if "crm_id" in staged.columns:
            return checkpoint(
                owner_performance(
                    enrich_transactions(
                        monthly, accounts, MART_DETAIL_COLUMNS, saved=True
                    )
                )
            )
        return checkpoint(
            owner_performance(
                enrich_from_links(monthly, merchants, MART_DETAIL_COLUMNS)
            )
        )

    builders = {
        "owner_performance": build_performance,
        "ownership_penetration": lambda: ownership_penetration(
            build_performance().withColumnRenamed("total_spend", "spend")
        ),
        "merchant_lifecycle": lambda: merchant_lifecycle(merchants, as_of),
        "conversion_lift": lambda: conversion_lift(merchants, staged=monthly),
    }
    return {name: builders[name]() for name in mart_names}
