"""Prepare the merchant and company sides of a match, blocked by market."""

from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.operators.enrichment import normalize_market
from spendlink.operators.joins import lookup_join
from spendlink.operators.presentation import stack

NAME_KEY = ("market", "merchant_name")
# Key order for joins and windows. Spark sorts fastest on a high-cardinality leading key, and there are few markets.
NAME_FIRST_KEY = ("merchant_name", "market")
COMPANY_KEY = ("market", "company_name")
PAIR_KEY = ("market", "merchant_name", "company_name")


def get_distinct_names(transactions: DataFrame) -> DataFrame:
    """Deduplicate merchant names per market, so each is matched once regardless of its transaction count."""
    return normalize_market(transactions.select(*NAME_KEY).dropna()).distinct()


def get_linkable_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts with non-null keys, keeping the highest id when a name is duplicated within a market."""
    valid_accounts = normalize_market(accounts.select("id", *COMPANY_KEY).dropna())
    return valid_accounts.groupBy(*COMPANY_KEY).agg(*aliased_columns(crm_id="max(id)"))


def union_names(names: DataFrame, companies: DataFrame) -> DataFrame:
    """Union merchant and company names into one DataFrame of ``market``, ``name`` and ``is_company``."""
    return names.selectExpr(
        "market", "merchant_name AS name", "false AS is_company"
    ).unionByName(
        companies.selectExpr("market", "company_name AS name", "true AS is_company")
    )


def with_crm_id(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``crm_id`` of each link's company."""
    return lookup_join(
        links,
        companies.select(*COMPANY_KEY, "crm_id"),
        COMPANY_KEY,
        trust_estimate=True,
    )


def get_shared_markets(names: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the markets present in both DataFrames."""
    return names.select("market").intersect(companies.select("market"))


def restrict_to_shared_markets(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose market also occurs in ``other_df``."""
    return lookup_join(
        df,
        other_df.select("market").distinct(),
        ["market"],
        "semi",
        trust_estimate=True,
    )


def market_blocks(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transactions, names, companies and candidate pairs per market, and flag markets present on both sides."""
    sides = {
        "merchant": transactions.selectExpr("market", "merchant_name AS name"),
        "company": accounts.selectExpr("market", "company_name AS name"),
    }
    merchant_filter = "FILTER (WHERE side = 'merchant')"
    company_filter = "FILTER (WHERE side = 'company')"
    return (
        normalize_market(stack(sides, "side").filter("market IS NOT NULL"))
        .groupBy("market", "side", "name")
        .count()
        .groupBy("market")
        .agg(
            *aliased_columns(
                transaction_rows=f"coalesce(sum(count) {merchant_filter}, 0)",
                merchant_names=f"count(name) {merchant_filter}",
                companies=f"count(name) {company_filter}",
                candidate_pairs=f"count(name) {merchant_filter} * count(name) {company_filter}",
                is_shared=f"count(*) {merchant_filter} > 0 AND count(*) {company_filter} > 0",
            )
        )
    )
