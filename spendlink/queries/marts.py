"""Queries for enriched transactions, the marts and their staging and intermediate models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.operators import audits, enrichment, marts, presentation
from spendlink.operators.enrichment import ACCOUNT_DETAIL_COLUMNS, MART_DETAIL_COLUMNS
from spendlink.queries.inputs import REPORT_DATE, Inputs


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged transactions used by downstream models."""
    return Inputs(spark, folder).staged()


def stage_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned, staged accounts used by downstream models."""
    return enrichment.stage_accounts(Inputs(spark, folder).accounts())


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transaction with its account details, joined on market and normalized name."""
    return Inputs(spark, folder).enriched(*ACCOUNT_DETAIL_COLUMNS)


def owner_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend, merchant counts, contract value and tenure by ownership, region, category and owner."""
    return marts.owner_performance(Inputs(spark, folder).months(*MART_DETAIL_COLUMNS))


def spend_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by month, category, region and ownership status."""
    return marts.spend_by_ownership(Inputs(spark, folder).months())


def ownership_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the managed share of spend by month, category and region."""
    return marts.ownership_penetration(Inputs(spark, folder).months())


def merchant_lifecycle(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return lifetime spend, recency and status for each merchant."""
    return marts.merchant_lifecycle(
        Inputs(spark, folder).merchants("account_owner"), as_of
    )


def merchant_firsts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates of each merchant's first transaction and first managed transaction."""
    return marts.merchant_first_dates(Inputs(spark, folder).merchants("account_owner"))


def monthly_domain_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by domain and month."""
    return marts.monthly_domain_spend(Inputs(spark, folder).transactions())


def conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend in the year before and after each merchant name's conversion."""
    inputs = Inputs(spark, folder)
    return marts.conversion_lift(
        inputs.merchants("account_owner"), staged=inputs.staged()
    )


def domain_conversion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lift mart with one conversion per domain, to avoid double-counting spend."""
    inputs = Inputs(spark, folder)
    return marts.conversion_lift(
        inputs.merchants("account_owner"), grain="domain", staged=inputs.staged()
    )


def union_marts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Union the four marts into one sparse DataFrame."""
    return presentation.union_marts(Inputs(spark, folder).marts(as_of))


def order_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the three sorted marts, numbered in display order."""
    return presentation.number_mart_rows(
        Inputs(spark, folder).marts(REPORT_DATE, presentation.SORTED_MARTS)
    )


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly managed spend between the lifecycle mart and the other marts."""
    return audits.mart_reconciliation(Inputs(spark, folder).enriched("account_owner"))
