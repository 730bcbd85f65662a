"""Queries for merchant trends, leads, graph analysis and approximate aggregations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.matching import blocks, duplicates, networks
from spendlink.operators import leads, sketches, trends
from spendlink.queries import marts
from spendlink.queries.inputs import REPORT_DATE, Inputs, create_scratch_warehouse
from spendlink.sources.sinks import publish_table


def penetration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return penetration per region by calendar month and over the trailing twelve months."""
    return trends.penetration_trend(marts.ownership_penetration(spark, folder))


def lifecycle_transitions(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return merchant status transitions at each month end across three calendar years."""
    return trends.lifecycle_transitions(
        Inputs(spark, folder).transactions(), date(as_of.year - 2, 1, 1), as_of
    )


def lift_vs_control(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare the spend growth of converted domains with a control group of never-managed domains."""
    return trends.lift_vs_control(Inputs(spark, folder).enriched(), as_of)


def conversion_cohorts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the converted domains still active in each of the twelve months after conversion."""
    return trends.conversion_cohorts(marts.domain_conversion_lift(spark, folder), as_of)


def top_targets_per_market(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each market's top ten year-to-date leads among domains not managed in any market."""
    inputs = Inputs(spark, folder)
    return leads.top_targets_per_market(
        inputs.staged(), inputs.accounts(), date(as_of.year, 1, 1), as_of
    )


def cross_market_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmanaged spend for companies that have an account in another market."""
    inputs = Inputs(spark, folder)
    return leads.cross_market_leads(inputs.staged(), inputs.accounts())


def merchant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster domains into merchants based on shared names."""
    return networks.cluster_merchants(Inputs(spark, folder).transactions())


def propagate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest accounts for unlinked names by propagating known links through shared domains."""
    inputs = Inputs(spark, folder)
    return networks.propagate_links(inputs.staged(), inputs.accounts())


def approx_similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of unmanaged names with high token overlap within a market, with no false negatives."""
    inputs = Inputs(spark, folder)
    names = blocks.get_distinct_names(inputs.transactions())
    companies = blocks.get_linkable_accounts(inputs.accounts())
    return duplicates.find_similar_unmanaged_names(names, companies)


def approx_merchant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish merchant sketches per month and region, and use them to estimate distinct counts at every rollup level."""
    sketches_df = sketches.build_merchant_sketches(Inputs(spark, folder).enriched())
    return sketches.estimate_merchant_counts(
        publish_table(create_scratch_warehouse(spark), "merchant_sketches", sketches_df)
    )


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate purchase amount quantiles by category and ownership status."""
    return sketches.spend_quantiles(Inputs(spark, folder).enriched())


def approx_frequent_unmanaged(spark: SparkSession, folder: str) -> DataFrame:
    """Find the domains that account for at least 0.1% of all unmanaged purchases."""
    return sketches.frequent_unmanaged_domains(Inputs(spark, folder).enriched())
