"""Time-series trends for penetration, merchant lifecycle status and post-conversion spend.

Every window function here runs on rows pre-aggregated by day or month, so the date range bounds its partition size.
"""

from datetime import date

from pyspark.sql import DataFrame

from spendlink.functions.dates import (
    RISK_DAYS,
    date_literal,
    month_start,
    month_diff,
    recency_label,
)
from spendlink.functions.expressions import aliased_columns, ratio, safe_ratio
from spendlink.operators.enrichment import IS_MANAGED, ensure_rollup_measures
from spendlink.operators.marts import MERCHANT_KEYS

HAS_DOMAIN_AND_DATE = "merchant_domain IS NOT NULL AND txn_date IS NOT NULL"


def penetration_trend(penetration: DataFrame) -> DataFrame:
    """Compute the spend-weighted managed share per region: monthly, trailing 12-month and prior-year rates."""
    month_window = "PARTITION BY transaction_region ORDER BY year(transaction_month) * 12 + month(transaction_month)"
    trailing_window = (
        f"OVER ({month_window} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
    )
    return (
        penetration.filter("transaction_month IS NOT NULL")
        .groupBy("transaction_region", "transaction_month")
        .agg(
            *aliased_columns(
                managed_spend="coalesce(sum(managed_spend), 0)",
                total_spend="coalesce(sum(total_spend), 0)",
            )
        )
        .select(
            "*",
            *aliased_columns(monthly_rate=safe_ratio("managed_spend", "total_spend")),
        )
        .select(
            "*",
            *aliased_columns(
                trailing_rate=safe_ratio(
                    f"sum(managed_spend) {trailing_window}",
                    f"sum(total_spend) {trailing_window}",
                ),
                prior_year_rate=f"max(monthly_rate) OVER ({month_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)",
            ),
        )
    )


def lifecycle_transitions(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count merchant transitions between New, Active, At Risk and Churned at each month end in a date range.

    From one active month until the next, a merchant's status is determined by that month's last purchase date.
    Identical intervals are aggregated first, so only the distinct ones are exploded into month ends.
    """

    def status_expr(as_of: str, last_purchase_date: str) -> str:
        return f"IF({last_purchase_date} IS NULL, 'New', {recency_label(f'datediff({as_of}, {last_purchase_date})')})"

    month_window = f"OVER (PARTITION BY {', '.join(MERCHANT_KEYS)} ORDER BY month)"
    intervals = (
        transactions.filter(
            f"{HAS_DOMAIN_AND_DATE} AND txn_date <= last_day({date_literal(end_date)})"
        )
        .groupBy(*MERCHANT_KEYS, *aliased_columns(month=month_start("txn_date")))
        .agg(*aliased_columns(last_date="max(txn_date)"))
        .select(
            "*",
            *aliased_columns(
                date_before=f"lag(last_date) {month_window}",
                next_month=f"lead(month) {month_window}",
            ),
        )
        .groupBy(
            "last_date",
            *aliased_columns(
                status_before=status_expr("date_sub(month, 1)", "date_before"),
                first_month=f"greatest(month, {month_start(date_literal(start_date))})",
                final_month=f"coalesce(add_months(next_month, -1), {month_start(date_literal(end_date))})",
            ),
        )
        .agg(*aliased_columns(merchants="count(*)"))
    )
    prior_month_status = status_expr("date_sub(month, 1)", "last_date")
    return (
        intervals.filter("first_month <= final_month")
        .selectExpr(
            "*",
            f"explode(sequence(0, {month_diff('first_month', 'final_month')})) AS step",
        )
        .selectExpr("*", "add_months(first_month, step) AS month")
        .groupBy(
            *aliased_columns(
                month_end="last_day(month)",
                from_status=f"IF(month <= last_date, status_before, {prior_month_status})",
                to_status=status_expr("last_day(month)", "last_date"),
            )
        )
        .agg(*aliased_columns(merchants="sum(merchants)"))
    )


def lift_vs_control(
    enriched: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Compare the spend growth of converted domains with a never-managed control group, per conversion month.

    Growth compares equal windows of ``months`` before and after the conversion month, for domains active in the
    pre-period. Conversions whose post-period extends beyond the ``as_of`` month are excluded.
    """
    pre_post_spend = (
        enriched.filter(HAS_DOMAIN_AND_DATE)
        .groupBy("merchant_domain", *aliased_columns(month=month_start("txn_date")))
        .agg(
            *aliased_columns(
                spend="coalesce(sum(spend), 0)", managed=f"bool_or({IS_MANAGED})"
            )
        )
        .selectExpr(
            "*",
            "min(IF(managed, month, NULL)) OVER (PARTITION BY merchant_domain) AS converted_in",
        )
        .selectExpr(
            "*", f"explode(array_remove(sequence({-months}, {months}), 0)) AS step"
        )
        .selectExpr(
            "*",
            "add_months(month, -step) AS conversion_month",
            "converted_in IS NOT NULL AS treated",
        )
        .filter("NOT treated OR converted_in = conversion_month")
        .filter(
            f"conversion_month <= add_months({month_start(date_literal(as_of))}, {-months})"
        )
        .groupBy("merchant_domain", "treated", "conversion_month")
        .agg(
            *aliased_columns(
                before="sum(IF(step < 0, spend, NULL))",
                after="sum(IF(step > 0, spend, 0))",
            )
        )
        .filter("before IS NOT NULL")
    )

    def lift_expr(group_filter: str) -> str:
        before, after = (
            f"sum({column}) FILTER (WHERE {group_filter})"
            for column in ("before", "after")
        )
        return f"IF({before} > 0, {ratio(f'{after} - {before}', before)}, NULL)"

    return (
        pre_post_spend.groupBy("conversion_month")
        .agg(
            *aliased_columns(
                treated_domains="count_if(treated)",
                control_domains="count_if(NOT treated)",
                treated_lift=lift_expr("treated"),
                control_lift=lift_expr("NOT treated"),
            )
        )
        .filter("treated_domains > 0")
        .selectExpr("*", "treated_lift - control_lift AS net_lift")
    )


def conversion_cohorts(
    domain_lift: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Compute monthly domain retention for each conversion cohort, including months with no activity."""
    return (
        domain_lift.filter("months_from_conversion >= 0")
        .groupBy(
            *aliased_columns(cohort_month=month_start("first_managed_date")),
            "months_from_conversion",
        )
        .agg(
            *aliased_columns(
                activity="struct(count(*) AS domains, sum(total_monthly_spend) AS spend)"
            )
        )
        .groupBy("cohort_month")
        .agg(
            *aliased_columns(
                by_offset="map_from_entries(collect_list(struct(months_from_conversion, activity)))"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {months})) AS months_from_conversion")
        .filter(
            f"add_months(cohort_month, months_from_conversion) <= {date_literal(as_of)}"
        )
        .selectExpr(
            "cohort_month",
            "months_from_conversion",
            "by_offset[0].domains AS cohort_domains",
            "coalesce(try_element_at(by_offset, months_from_conversion).domains, 0) AS active_domains",
            "coalesce(try_element_at(by_offset, months_from_conversion).spend, 0) AS total_spend",
        )
        .selectExpr("*", "active_domains / cohort_domains AS retention_rate")
    )


def domain_first_purchases(enriched: DataFrame) -> DataFrame:
    """Return each domain's first purchase date, plus the date and account of its first managed purchase, if any."""
    dated_df = ensure_rollup_measures(enriched).filter(
        "merchant_domain IS NOT NULL AND first_date IS NOT NULL"
    )
    first_date_columns = aliased_columns(
        first_transaction_date="first_date",
        first_managed_date=f"IF({IS_MANAGED}, first_date, NULL)",
    )
    return merge_domain_firsts(dated_df.select("*", *first_date_columns))


def merge_domain_firsts(parts: DataFrame) -> DataFrame:
    """Merge the unioned ``domain_first_purchases`` results of several transaction batches into one row per domain."""
    first_conversion = "min(IF(first_managed_date IS NULL, NULL, struct(first_managed_date, company_name, account_owner)))"
    return (
        parts.groupBy("merchant_domain")
        .agg(
            *aliased_columns(
                first_transaction_date="min(first_transaction_date)",
                conversion=first_conversion,
            )
        )
        .selectExpr(
            "merchant_domain",
            "first_transaction_date",
            "conversion.first_managed_date",
            "datediff(conversion.first_managed_date, first_transaction_date) AS days_to_convert",
            "conversion.company_name",
            "conversion.account_owner",
        )
    )


def sessionize_activity(
    transactions: DataFrame, gap_days: int = RISK_DAYS
) -> DataFrame:
    """Split each domain's transactions into sessions (spells) at inactivity gaps longer than ``gap_days``."""
    # A bucket of ``gap_days + 1`` days cannot contain such a gap, so each bucket can be pre-aggregated to one row.
    buckets = (
        transactions.filter(HAS_DOMAIN_AND_DATE)
        .groupBy(
            "merchant_domain",
            *aliased_columns(slot=f"floor(unix_date(txn_date) / {gap_days + 1})"),
        )
        .agg(
            *aliased_columns(
                spell_start="min(txn_date)",
                spell_end="max(txn_date)",
                transaction_rows="count(*)",
                total_spend="sum(spend)",
            )
        )
    )
    return join_spells(buckets, gap_days)


def join_spells(spells: DataFrame, gap_days: int = RISK_DAYS) -> DataFrame:
    """Merge a domain's sessions (spells) that overlap or are at most ``gap_days`` apart, and flag win-backs."""
    domain_window = "PARTITION BY merchant_domain ORDER BY spell_start"
    max_previous_end = f"max(spell_end) OVER ({domain_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spells.selectExpr(
            "*",
            f"datediff(spell_start, {max_previous_end}) > {gap_days} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({domain_window}) AS pauses")
        .groupBy("merchant_domain", "pauses")
        .agg(
            *aliased_columns(
                spell_start="min(spell_start)",
                spell_end="max(spell_end)",
                transaction_rows="sum(transaction_rows)",
                total_spend="sum(total_spend)",
            )
        )
        .selectExpr("* EXCEPT (pauses)", "pauses > 0 AS is_win_back")
    )
