"""Queries for the metrics, charts and lists on the executive, team and lead dashboards."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.operators import executive, filters, leads, team
from spendlink.plans.deliveries import publish_lead_dashboard
from spendlink.queries import marts
from spendlink.queries.inputs import REPORT_DATE, Inputs, create_scratch_warehouse
from spendlink.sources.checkpoints import checkpoint


def executive_dashboard(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return unmanaged opportunity, penetration, contract value, conversions and lift in a single row."""
    required_marts = Inputs(spark, folder).marts(
        as_of, ["owner_performance", "ownership_penetration", "conversion_lift"]
    )
    return executive.executive_dashboard(*required_marts.values(), as_of)


def unmanaged_opportunity(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return unmanaged spend over the trailing twelve months."""
    return executive.unmanaged_opportunity(
        marts.ownership_penetration(spark, folder), as_of
    )


def total_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of all penetration rates."""
    return executive.total_penetration(marts.ownership_penetration(spark, folder))


def avg_managed_acv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average annual contract value (ACV) per managed merchant."""
    return executive.avg_managed_acv(marts.owner_performance(spark, folder))


def merchants_converted(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the merchant names converted in the trailing twelve months."""
    return executive.merchants_converted(marts.conversion_lift(spark, folder), as_of)


def six_month_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return average monthly spend in the six months before and after conversion, and the resulting lift."""
    return executive.six_month_lift(marts.conversion_lift(spark, folder))


def avg_days_to_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average number of days from a merchant's first transaction to its first managed transaction."""
    return executive.avg_days_to_convert(marts.conversion_lift(spark, folder))


def managed_vs_unmanaged(spark: SparkSession, folder: str) -> DataFrame:
    """Return managed and unmanaged spend by month of year."""
    return executive.managed_vs_unmanaged(marts.ownership_penetration(spark, folder))


def penetration_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return unweighted and spend-weighted penetration by month of year."""
    return executive.penetration_by_month(marts.ownership_penetration(spark, folder))


def unmanaged_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmanaged spend by merchant category."""
    return executive.unmanaged_by_category(marts.ownership_penetration(spark, folder))


def lift_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return average monthly spend from six months before conversion to six months after."""
    return executive.lift_curve(marts.conversion_lift(spark, folder))


def conversion_velocity(
    spark: SparkSession, folder: str, owners: Collection[str] | None = None
) -> DataFrame:
    """Return the distribution of merchants' time to conversion, in 30-day bins."""
    return executive.conversion_velocity(marts.conversion_lift(spark, folder), owners)


def team_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return managed spend, contract value and tenure per owner, with both rankings."""
    return team.team_dashboard(marts.owner_performance(spark, folder))


def spend_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return managed spend per owner, in descending order."""
    return team.spend_per_owner(marts.owner_performance(spark, folder))


def spend_vs_acv(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spend with contract value for each owner."""
    return team.spend_vs_acv(marts.owner_performance(spark, folder))


def tenure_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return average account tenure per owner, in descending order."""
    return team.tenure_per_owner(marts.owner_performance(spark, folder))


def lead_dashboard(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish both call lists and return the unmanaged merchant count, their spend and each list's row count."""
    return publish_lead_dashboard(
        create_scratch_warehouse(spark), marts.merchant_lifecycle(spark, folder, as_of)
    )


def unmanaged_merchant_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the domains that have an unmanaged merchant name."""
    return leads.unmanaged_merchant_count(marts.merchant_lifecycle(spark, folder))


def unmanaged_lifetime_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total lifetime spend of unmanaged merchants."""
    return leads.unmanaged_lifetime_spend(marts.merchant_lifecycle(spark, folder))


def top_unmanaged_targets(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Return all unmanaged merchants, sorted by lifetime spend descending."""
    return leads.top_unmanaged_targets(
        marts.merchant_lifecycle(spark, folder, as_of), names
    )


def unmanaged_churn_risk(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return unmanaged merchants inactive for 31 to 90 days, sorted by spend descending."""
    return leads.unmanaged_churn_risk(marts.merchant_lifecycle(spark, folder, as_of))


def lead_measure_rows(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Unpivot both call lists into measure name and value pairs."""
    return leads.lead_measure_rows(
        checkpoint(marts.merchant_lifecycle(spark, folder, as_of))
    )


def saved_view_totals(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the merchant count, domain count and spend for each saved dashboard filter."""
    saved_filters = Inputs(spark, folder).read("saved_filters")
    return filters.saved_view_totals(
        marts.merchant_lifecycle(spark, folder, as_of), saved_filters
    )
