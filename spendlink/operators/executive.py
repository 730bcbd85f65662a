"""Executive dashboard metrics: unmanaged spend and the spend lift from converting merchants."""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame

from spendlink.functions.dates import date_literal
from spendlink.functions.expressions import aliased_columns, ratio, safe_ratio
from spendlink.operators.filters import filter_dimensions, filter_measures
from spendlink.operators.marts import CONVERSION_PERIODS
from spendlink.operators.ordering import label_position_expr
from spendlink.operators.presentation import combine_single_row_frames

MonthAxis = Literal["month_of_year", "calendar_month"]

_DAYS_TO_CONVERT = "datediff(first_managed_date, first_transaction_date)"


def _trailing_year_predicate(as_of: date | None) -> str:
    return f"transaction_month >= add_months({date_literal(as_of)}, -12)"


def _penetration_kpis(penetration: DataFrame, as_of: date | None = None) -> DataFrame:
    return penetration.agg(
        *aliased_columns(
            unmanaged_opportunity=f"coalesce(sum(unmanaged_spend) FILTER (WHERE {_trailing_year_predicate(as_of)}), 0)",
            total_penetration="sum(managed_penetration_rate)",
            weighted_penetration=ratio("sum(managed_spend)", "sum(total_spend)"),
        )
    )


def _lift_kpis(
    lift: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    pre_avg = f"avg(IF(months_from_conversion BETWEEN {-months} AND -1, double(total_monthly_spend), NULL))"
    post_avg = f"avg(IF(months_from_conversion BETWEEN 1 AND {months}, double(total_monthly_spend), NULL))"
    is_recent_conversion = (
        f"months_from_conversion = 0 AND {_trailing_year_predicate(as_of)}"
    )
    return lift.agg(
        *aliased_columns(
            merchants_converted=f"count(DISTINCT IF({is_recent_conversion}, merchant_name, NULL))",
            pre_avg_spend=pre_avg,
            post_avg_spend=post_avg,
            six_month_lift=ratio(f"{post_avg} - {pre_avg}", pre_avg),
            avg_days_to_convert=f"avg({_DAYS_TO_CONVERT})",
        )
    )


def executive_dashboard(
    performance: DataFrame,
    penetration: DataFrame,
    lift: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return all headline KPIs in one row, scanning each mart once."""
    return combine_single_row_frames(
        _penetration_kpis(penetration, as_of),
        avg_managed_acv(performance),
        _lift_kpis(lift, as_of),
    )


def unmanaged_opportunity(
    penetration: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Sum unmanaged spend over the months that began no more than a year before ``as_of``."""
    return _penetration_kpis(penetration, as_of).select("unmanaged_opportunity")


def total_penetration(penetration: DataFrame, weighted: bool = False) -> DataFrame:
    """Return the sum of the mart's penetration rates or, if ``weighted``, managed spend divided by total spend."""
    return _penetration_kpis(penetration).select(
        "weighted_penetration" if weighted else "total_penetration"
    )


def avg_managed_acv(performance: DataFrame) -> DataFrame:
    """Return total managed contract value divided by the sum of the mart's managed merchant counts."""
    return performance.agg(
        *aliased_columns(
            avg_managed_acv=ratio(
                "sum(total_acv_managed)", "sum(unique_managed_merchants)"
            )
        )
    )


def merchants_converted(lift: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count the distinct merchant names whose conversion month began no more than a year before ``as_of``."""
    return _lift_kpis(lift, as_of).select("merchants_converted")


def six_month_lift(lift: DataFrame, months: int = 6) -> DataFrame:
    """Return mean monthly spend before and after conversion and its relative change, weighting mart rows equally."""
    return _lift_kpis(lift, months=months).select(
        "pre_avg_spend", "post_avg_spend", "six_month_lift"
    )


def avg_days_to_convert(lift: DataFrame) -> DataFrame:
    """Return mean days from first transaction to first managed one. Each merchant counts once per active month."""
    return _lift_kpis(lift).select("avg_days_to_convert")


def _month_axis(by: MonthAxis) -> list[Column]:
    return aliased_columns(
        **{
            by: {
                "month_of_year": "month(transaction_month)",
                "calendar_month": "transaction_month",
            }[by]
        }
    )


def managed_vs_unmanaged(
    penetration: DataFrame, by: MonthAxis = "month_of_year"
) -> DataFrame:
    """Sum managed and unmanaged spend per month. By default, the same month is aggregated across years."""
    aggregations = aliased_columns(
        managed_spend="sum(managed_spend)", unmanaged_spend="sum(unmanaged_spend)"
    )
    return filter_measures(
        penetration.groupBy(*_month_axis(by)).agg(*aggregations),
        non_null=["managed_spend"],
    )


def penetration_by_month(
    penetration: DataFrame, by: MonthAxis = "month_of_year"
) -> DataFrame:
    """Return managed penetration per month, both as the unweighted mean of the mart's rates and weighted by spend."""
    return penetration.groupBy(*_month_axis(by)).agg(
        *aliased_columns(
            avg_penetration_rate="avg(managed_penetration_rate)",
            weighted_rate=safe_ratio(
                "coalesce(sum(managed_spend), 0)", "sum(total_spend)"
            ),
        )
    )


def unmanaged_by_category(penetration: DataFrame) -> DataFrame:
    """Sum unmanaged spend per merchant category."""
    totals = penetration.groupBy("merchant_category").agg(
        *aliased_columns(unmanaged_spend="sum(unmanaged_spend)")
    )
    return filter_measures(totals, non_null=["unmanaged_spend"])


def lift_curve(
    lift: DataFrame, months: int = 6, offset_sum_limit: int | None = None
) -> DataFrame:
    """Return mean monthly spend for each month offset up to ``months`` before and after conversion.

    If ``offset_sum_limit`` is set, drop points whose offsets, summed over their mart rows, exceed it in absolute value.
    """
    curve = (
        lift.filter(f"abs(months_from_conversion) <= {months}")
        .groupBy(
            "months_from_conversion",
            "conversion_period",
            *aliased_columns(
                period_position=label_position_expr(
                    "conversion_period", CONVERSION_PERIODS
                )
            ),
        )
        .agg(
            *aliased_columns(
                mart_rows="count(*)",
                avg_monthly_spend="avg(double(total_monthly_spend))",
            )
        )
    )
    if offset_sum_limit is None:
        return curve
    return curve.filter(
        f"abs(months_from_conversion * mart_rows) <= {offset_sum_limit}"
    )


def conversion_velocity(
    lift: DataFrame, owners: Collection[str] | None = None, bin_days: int = 30
) -> DataFrame:
    """Return a histogram of distinct merchant names by days to convert, filling gaps with empty bins."""
    filtered = filter_dimensions(
        lift.filter("converting_account_owner IS NOT NULL"),
        {"converting_account_owner": owners},
    )
    return (
        filtered.groupBy(
            *aliased_columns(
                bin_start=f"int(floor({_DAYS_TO_CONVERT} / {bin_days}) * {bin_days})"
            )
        )
        .agg(*aliased_columns(merchants="count(DISTINCT merchant_name)"))
        .agg(
            *aliased_columns(
                bins=f"sequence(min(bin_start), max(bin_start), {bin_days})",
                counts="map_from_entries(collect_list(struct(bin_start, merchants)))",
            )
        )
        .selectExpr("explode(bins) AS bin_start", "counts")
        .selectExpr(
            "bin_start", "coalesce(try_element_at(counts, bin_start), 0) AS merchants"
        )
    )
