"""End-to-end entity resolution: run both matching passes to assign a ``crm_id`` to transactions."""

from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.matching.blocks import (
    NAME_KEY,
    NAME_FIRST_KEY,
    PAIR_KEY,
    get_linkable_accounts,
    get_distinct_names,
)
from spendlink.matching.fuzzy import fuzzy_match
from spendlink.matching.screening import screened_names
from spendlink.matching.semantic import PairScorer, link_neighbors, retrieve_candidates
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.operators.enrichment import normalize_market
from spendlink.operators.joins import Lookup, lookup_join
from spendlink.operators.presentation import stack
from spendlink.sources.checkpoints import checkpoint, checkpoint_all


def match_sides(
    transactions: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct names and linkable companies, checkpointed because matching reads them repeatedly."""
    return checkpoint_all(
        get_distinct_names(transactions), get_linkable_accounts(accounts)
    )


def get_unmatched_names(names: DataFrame, links: DataFrame) -> DataFrame:
    """Return the names that have no link."""
    return names.join(links.select(*NAME_KEY), list(NAME_KEY), "anti")


def combine_links(fuzzy_links: DataFrame, semantic_links: DataFrame) -> DataFrame:
    """Union the links from both passes, labeling each with the ``method`` that found it."""
    return stack({"fuzzy": fuzzy_links, "semantic": semantic_links}, "method").select(
        *PAIR_KEY, "crm_id", "method"
    )


def link_names(
    transactions: DataFrame,
    accounts: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Return at most one link per market and merchant name, by fuzzy matching and then vector search for the rest.

    Both passes validate their links, so they can share a single run of ``screened_names``.
    """
    names, companies = match_sides(transactions, accounts)
    names = screened_names(names, companies, vectors, settings.jaccard_threshold)
    fuzzy_links = checkpoint(fuzzy_match(names, companies, settings))
    neighbors = retrieve_candidates(
        get_unmatched_names(names, fuzzy_links), companies, vectors, settings, scorer
    )
    return combine_links(
        fuzzy_links, link_neighbors(neighbors, companies, settings, scorer)
    )


def attach_account_id(
    transactions: DataFrame, links: DataFrame, columns: tuple[str, ...] = ("crm_id",)
) -> DataFrame:
    """Upper-case the market and left join ``columns`` from the links, keeping one row per transaction."""
    normalized = normalize_market(transactions.drop(*columns))
    linked = Lookup(
        links.select(*NAME_KEY, *columns), NAME_FIRST_KEY, hashed=True
    ).join(normalized, rescan=True)
    return linked.selectExpr(*map(quoted, normalized.columns), *columns)


def resolve_entities(
    transactions: DataFrame,
    accounts: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Add the matched account's ``crm_id``, or null, to each transaction. All other columns pass through."""
    return attach_account_id(
        transactions, link_names(transactions, accounts, vectors, settings, scorer)
    )


def name_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate row count and spend by upper-cased market and merchant name, including null keys."""
    totals = aliased_columns(transaction_rows="count(*)", total_spend="sum(spend)")
    return normalize_market(transactions).groupBy(*NAME_KEY).agg(*totals)


def unmatched_name_queue(
    transactions: DataFrame,
    accounts: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Build a manual review queue of names that neither pass matched, with their spend, nearest company and reason.

    The second pass and the suggestions share a single vector search.
    """
    names, companies = checkpoint_all(
        name_totals(transactions).dropna(subset=list(NAME_KEY)),
        get_linkable_accounts(accounts),
    )
    fuzzy_unmatched = checkpoint(
        get_unmatched_names(names, fuzzy_match(names, companies, settings))
    )
    neighbors = checkpoint(
        retrieve_candidates(fuzzy_unmatched, companies, vectors, settings, scorer)
    )
    unmatched = get_unmatched_names(
        fuzzy_unmatched, link_neighbors(neighbors, companies, settings, scorer)
    )
    suggestions = unmatched.join(
        neighbors.filter("neighbor_rank = 1"), list(NAME_KEY), "left"
    )
    markets = companies.selectExpr("market", "true AS has_accounts").distinct()
    return lookup_join(suggestions, markets, ["market"]).selectExpr(
        *NAME_KEY,
        "transaction_rows",
        "total_spend",
        "company_name AS nearest_company",
        "cosine",
        """CASE WHEN has_accounts IS NULL THEN 'no accounts'
                WHEN cosine IS NULL THEN 'no candidates' ELSE 'rejected' END AS reason""",
    )
