"""Team dashboard metrics per account owner, derived from the performance mart."""

from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.operators.enrichment import IS_MANAGED
from spendlink.operators.filters import relabel_ownership
from spendlink.operators.ordering import order_by_measure


def _aggregate_owner_metrics(performance: DataFrame) -> DataFrame:
    return (
        relabel_ownership(performance)
        .groupBy("account_owner")
        .agg(
            *aliased_columns(
                manages=f"bool_or({IS_MANAGED})",
                has_tenure="count(avg_tenure_months_managed) > 0",
                has_acv="count(avg_acv_managed) > 0",
                managed_spend=f"sum(total_spend) FILTER (WHERE {IS_MANAGED})",
                total_spend="sum(total_spend)",
                total_acv="sum(total_acv_managed)",
                avg_tenure_months="avg(avg_tenure_months_managed)",
            )
        )
    )


def spend_per_owner(performance: DataFrame) -> DataFrame:
    """Return managed spend per owner in descending order."""
    owners = (
        _aggregate_owner_metrics(performance)
        .filter("manages")
        .select("account_owner", "managed_spend")
    )
    return order_by_measure(owners, "account_owner", "managed_spend")


def spend_vs_acv(performance: DataFrame) -> DataFrame:
    """Return spend and contract value for owners with a known tenure. The null-owner row includes unmanaged spend."""
    return (
        _aggregate_owner_metrics(performance)
        .filter("has_tenure")
        .select("account_owner", "total_spend", "total_acv")
    )


def tenure_per_owner(performance: DataFrame) -> DataFrame:
    """Return the unweighted mean of the mart's average tenures per owner with a known contract value, descending."""
    owners = (
        _aggregate_owner_metrics(performance)
        .filter("has_acv")
        .select("account_owner", "avg_tenure_months")
    )
    return order_by_measure(owners, "account_owner", "avg_tenure_months")


def team_dashboard(performance: DataFrame) -> DataFrame:
    """Combine the three team charts into one row per owner with managed spend, including spend and tenure ranks.

    Unpartitioned windows are safe here because their input has one row per owner, regardless of the mart's size.
    """

    def build_rank_expr(measure: str) -> str:
        return f"row_number() OVER (ORDER BY {measure} DESC NULLS LAST, account_owner NULLS LAST)"

    owners = _aggregate_owner_metrics(performance).filter("manages")
    return owners.selectExpr(
        "* EXCEPT (avg_tenure_months)", "IF(has_acv, avg_tenure_months, NULL) AS tenure"
    ).select(
        "account_owner",
        "managed_spend",
        *aliased_columns(
            spend_position=build_rank_expr("managed_spend"),
            scatter_spend="IF(has_tenure, total_spend, NULL)",
            scatter_acv="IF(has_tenure, total_acv, NULL)",
            avg_tenure_months="tenure",
            tenure_position=build_rank_expr("round(tenure, 6)"),
        ),
    )
