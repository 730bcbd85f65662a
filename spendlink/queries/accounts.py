"""CRM account queries: duplicates, keys, owners and the impact of account changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.matching import duplicates
from spendlink.operators import audits, owners
from spendlink.operators.accounts import clean_accounts, with_completeness_score
from spendlink.operators.changes import apply_changes
from spendlink.operators.enrichment import find_changed_links
from spendlink.queries.inputs import REPORT_DATE, Inputs, create_scratch_warehouse
from spendlink.sources.checkpoints import checkpoint
from spendlink.sources.sinks import publish_table


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, blank and distinct values in every column of both raw sources."""
    tables = {
        name: Inputs(spark, folder).read(name)
        for name in ("merchant_transactions", "raw_crm_accounts")
    }
    return audits.source_quality_report(tables)


def crm_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what account deduplication drops for each company."""
    return audits.crm_duplicate_audit(Inputs(spark, folder).raw_accounts())


def account_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find source IDs and hashed keys that do not uniquely identify a company."""
    return audits.account_key_conflicts(Inputs(spark, folder).raw_accounts())


def clean_accounts_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most complete CRM record per company and market."""
    return with_completeness_score(
        clean_accounts(
            Inputs(spark, folder).raw_accounts(), keys=("company_name", "market")
        )
    )


def duplicate_account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of cleaned accounts that are likely duplicates."""
    return duplicates.duplicate_account_pairs(Inputs(spark, folder).accounts())


def account_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar accounts transitively into families, with their combined contract value."""
    return duplicates.account_families(Inputs(spark, folder).accounts())


def owner_book_of_business(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each owner's accounts, contract value and ratio of spend to contract value."""
    inputs = Inputs(spark, folder)
    return owners.owner_book_of_business(
        inputs.accounts(), inputs.merchants("company_name")
    )


def managed_spend_bridge(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Split each owner's monthly change in managed spend by new, returning, growing, shrinking and lapsed accounts."""
    inputs = Inputs(spark, folder)
    return owners.managed_spend_bridge(inputs.staged(), inputs.accounts(), as_of)


def dormant_accounts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find accounts with no transactions or no recent activity."""
    inputs = Inputs(spark, folder)
    return owners.dormant_accounts(
        inputs.accounts(), inputs.merchants("company_name"), as_of
    )


def relink_changed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchant names whose account link is added, removed or updated by the CRM changes."""
    inputs = Inputs(spark, folder)
    original_accounts = checkpoint(inputs.accounts())
    return find_changed_links(
        inputs.staged(),
        original_accounts,
        checkpoint(
            apply_changes(original_accounts, inputs.read("crm_account_changes"))
        ),
    )


def account_owner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the owner history, with one row per account and ownership period."""
    history = owners.account_owner_history(
        Inputs(spark, folder).read("crm_account_changes")
    )
    return publish_table(
        create_scratch_warehouse(spark), "account_owner_history", history
    )


def spend_by_owner_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly managed spend by the account owner as of the purchase date."""
    inputs = Inputs(spark, folder)
    enriched = inputs.enriched("company_name", "account_owner")
    return owners.spend_by_owner_at_time(enriched, inputs.read("crm_account_changes"))
