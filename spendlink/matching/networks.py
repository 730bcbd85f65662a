"""Resolve merchants across renames, abbreviations and domain changes using the graph of names and domains."""

from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.matching.blocks import get_linkable_accounts
from spendlink.matching.pairs import normalize_names
from spendlink.operators.enrichment import NAME_KEYS, CleanNameLinker
from spendlink.operators.graphs import connected_components, propagate_labels
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint

# A clean name with more domains than this, such as a payment processor's, is too generic to identify a merchant.
MAX_DOMAINS_PER_NAME = 5


def _filter_distinctive_names(name_domains: DataFrame, max_domains: int) -> DataFrame:
    """Return the non-empty clean names with at most ``max_domains`` domains, each with its first domain in sort order."""
    return (
        name_domains.filter("clean_name != ''")
        .select("clean_name", "merchant_domain")
        .distinct()
        .groupBy("clean_name")
        .agg(*aliased_columns(domains="count(*)", first_domain="min(merchant_domain)"))
        .filter(f"domains <= {max_domains}")
    )


def cluster_merchants(
    transactions: DataFrame, max_domains: int = MAX_DOMAINS_PER_NAME
) -> DataFrame:
    """Cluster domains into connected components by shared distinctive names, and add each cluster's size and spend."""
    merchants = transactions.filter("merchant_domain != ''").groupBy(
        "merchant_domain", "merchant_name"
    )
    totals = merchants.agg(*aliased_columns(spend="sum(spend)"))
    name_domains = checkpoint(
        normalize_names(totals, "merchant_name").drop("merchant_name")
    )
    shared_names = _filter_distinctive_names(name_domains, max_domains).filter(
        "domains > 1"
    )
    linked_domains = lookup_join(
        name_domains,
        shared_names,
        ["clean_name"],
        "inner",
        rescan=True,
        trust_estimate=True,
    )
    edges = linked_domains.select("merchant_domain", "first_domain").distinct()
    components = connected_components(edges).toDF("merchant_domain", "component")
    domains = (
        name_domains.groupBy("merchant_domain")
        .agg(*aliased_columns(spend="sum(spend)"))
        .join(components, "merchant_domain", "left")
        .selectExpr(
            "merchant_domain",
            "coalesce(component, merchant_domain) AS cluster_domain",
            "spend",
        )
    )
    clusters = domains.groupBy("cluster_domain").agg(
        *aliased_columns(cluster_size="count(*)", cluster_spend="sum(spend)")
    )
    return lookup_join(domains, clusters, ["cluster_domain"]).select(
        "merchant_domain", *clusters.columns
    )


def propagate_links(
    staged: DataFrame, accounts: DataFrame, max_domains: int = MAX_DOMAINS_PER_NAME
) -> DataFrame:
    """Suggest accounts for names connected to a linked name by shared domains, directly or transitively.

    Within each market, a name inherits the account of the nearest name linked by clean name, and ``hops`` is the graph
    distance to it. Empty and generic names are excluded.
    """
    raw_name_domains = (
        staged.filter("merchant_domain != ''")
        .select(*NAME_KEYS, "merchant_domain")
        .distinct()
    )
    name_domains = checkpoint(normalize_names(raw_name_domains, "merchant_name"))
    distinctive_names = _filter_distinctive_names(name_domains, max_domains).select(
        "clean_name"
    )
    eligible = lookup_join(
        name_domains.dropna(), distinctive_names, ["clean_name"], "semi", rescan=True
    ).drop("clean_name")
    linked = CleanNameLinker(accounts, ["company_name", "crm_id"]).link(eligible)
    # Label propagation needs scalar IDs, so encode (market, name) and (market, domain) as JSON, which can be parsed back.
    node, hub = (
        f"to_json(struct(transaction_market, {column}))"
        for column in ("merchant_name", "merchant_domain")
    )
    propagated = propagate_labels(
        linked.select(*aliased_columns(node=node, hub=hub, label="company_name"))
    ).selectExpr(
        f"json_tuple(node, 'transaction_market', 'merchant_name') AS ({', '.join(NAME_KEYS)})",
        "label AS company_name",
        "hops",
    )
    account_ids = get_linkable_accounts(accounts).withColumnRenamed(
        "market", "transaction_market"
    )
    suggestions = lookup_join(
        propagated, account_ids, ["transaction_market", "company_name"]
    )
    return suggestions.select(*NAME_KEYS, "company_name", "crm_id", "hops")
