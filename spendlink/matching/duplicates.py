"""Detect near-duplicates within one dataset: duplicate accounts and duplicate leads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns
from spendlink.matching.blocks import union_names
from spendlink.matching.lookalikes import (
    CLEAN_NAME_KEYS,
    find_overlapping_name_pairs,
    find_valid_name_pairs,
)
from spendlink.matching.pairs import normalize_names
from spendlink.matching.settings import DEFAULT_SETTINGS
from spendlink.operators.enrichment import normalize_market
from spendlink.operators.graphs import connected_components
from spendlink.operators.joins import BucketJoinSide, bucket_join, lookup_join, spread
from spendlink.sources.checkpoints import checkpoint


def find_similar_unmanaged_names(
    names: DataFrame,
    companies: DataFrame,
    min_jaccard: float = DEFAULT_SETTINGS.jaccard_threshold,
) -> DataFrame:
    """Find pairs of normalized merchant names with high word overlap, excluding names of accounts in that market."""
    normalized = normalize_names(spread(union_names(names, companies)), "name")
    unmanaged = (
        normalized.groupBy(*CLEAN_NAME_KEYS)
        .agg(*aliased_columns(managed="bool_or(is_company)"))
        .filter("NOT managed")
    )
    pairs = find_overlapping_name_pairs(checkpoint(unmanaged), min_jaccard)
    return pairs.toDF("transaction_market", "name_a", "name_b", "jaccard")


def _prepare_accounts(accounts: DataFrame) -> DataFrame:
    valid_accounts = accounts.filter("id IS NOT NULL").select(
        "id", "company_name", "market", "account_owner", "acv"
    )
    return checkpoint(normalize_names(normalize_market(valid_accounts), "company_name"))


def _distinct_clean_names(accounts: DataFrame) -> DataFrame:
    """Deduplicate non-empty normalized names per market, keeping the alphabetically first company name for each."""
    return (
        accounts.filter("clean_name != ''")
        .groupBy(*CLEAN_NAME_KEYS)
        .agg(*aliased_columns(first_company="min(company_name)"))
    )


def _expand_pairs_to_accounts(
    pairs: DataFrame, accounts: DataFrame, side: str
) -> DataFrame:
    """Join each pair to every account in its market that has the normalized name on the given ``side``."""
    name_column = f"{side}_clean"
    account_column = f"{side}_account"
    account_struct = (
        f"struct(market, clean_name, company_name, account_owner) AS {account_column}"
    )
    return bucket_join(
        BucketJoinSide(
            checkpoint(pairs),
            lambda df: df.selectExpr("*", f"xxhash64(market, {name_column}) AS bucket"),
        ),
        BucketJoinSide(
            accounts,
            lambda df: df.selectExpr(
                account_struct, "xxhash64(market, clean_name) AS bucket"
            ),
        ),
        expr(
            f"{account_column}.market = market AND {account_column}.clean_name = {name_column}"
        ),
    )


def duplicate_account_pairs(
    accounts: DataFrame, min_jaccard: float = DEFAULT_SETTINGS.jaccard_threshold
) -> DataFrame:
    """Find account pairs within a market whose names validate as the same company, and flag differing owners.

    Distinct normalized names are compared first, and only the valid pairs are then joined back to their accounts.
    """
    normalized = _prepare_accounts(accounts)
    valid_pairs = find_valid_name_pairs(_distinct_clean_names(normalized), min_jaccard)
    pairs = _expand_pairs_to_accounts(
        _expand_pairs_to_accounts(valid_pairs, normalized, "left"), normalized, "right"
    )
    left_name = "left_account.company_name"
    right_name = "right_account.company_name"
    return pairs.filter(
        f"left_clean != right_clean OR {left_name} < {right_name}"
    ).selectExpr(
        "market",
        f"least({left_name}, {right_name}) AS company_a",
        f"greatest({left_name}, {right_name}) AS company_b",
        "jaccard",
        "clean_score",
        "rule",
        "coalesce(left_account.account_owner != right_account.account_owner, false) AS owners_differ",
    )


def account_families(
    accounts: DataFrame, min_jaccard: float = DEFAULT_SETTINGS.jaccard_threshold
) -> DataFrame:
    """Assign each account to a family: its connected component in the graph of duplicate pairs.

    Accounts with the same normalized name form a single node, so a heavily duplicated name adds no edges.
    """
    normalized = _prepare_accounts(accounts)
    nodes = _distinct_clean_names(normalized)
    edges = find_valid_name_pairs(nodes, min_jaccard).filter(
        "left_clean != right_clean"
    )
    for side in ("left", "right"):
        edges = lookup_join(
            edges,
            nodes.toDF("market", f"{side}_clean", f"{side}_company"),
            ["market", f"{side}_clean"],
        )
    components = connected_components(
        edges.select("left_company", "right_company")
    ).toDF("first_company", "component")
    members = lookup_join(
        lookup_join(normalized, nodes, CLEAN_NAME_KEYS, rescan=True),
        components,
        ["first_company"],
    ).selectExpr("*", "coalesce(component, first_company, company_name) AS family_name")
    families = members.groupBy("family_name").agg(
        *aliased_columns(
            family_size="count(*)",
            family_owners="count(DISTINCT account_owner)",
            family_acv="sum(acv)",
        )
    )
    return lookup_join(members, families, ["family_name"]).selectExpr(
        "company_name", "id AS crm_id", *families.columns
    )
