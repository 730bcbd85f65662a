"""Measure match coverage and evaluate match quality against manual reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns, ratio
from spendlink.matching.blocks import COMPANY_KEY, NAME_KEY, PAIR_KEY, with_crm_id
from spendlink.matching.pairs import validate_pairs
from spendlink.operators.enrichment import normalize_market
from spendlink.operators.joins import lookup_join, spread
from spendlink.operators.ordering import top_k_per_group
from spendlink.sources.checkpoints import checkpoint


def match_coverage(totals: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate names, accounts, rows and spend per market and match method, from ``name_totals`` and ``link_names``."""
    return (
        totals.join(links, list(NAME_KEY), "left")
        .groupBy("market", *aliased_columns(method="coalesce(method, 'none')"))
        .agg(
            *aliased_columns(
                merchant_names="count(merchant_name)",
                accounts="count(DISTINCT crm_id)",
                transaction_rows="sum(transaction_rows)",
                total_spend="sum(total_spend)",
            )
        )
        .selectExpr(
            "*",
            "transaction_rows / sum(transaction_rows) OVER (PARTITION BY market) AS row_share",
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each reviewed pair, with its review time and id in ``decided``."""
    completed_reviews = normalize_market(reviews.dropna(subset=[*PAIR_KEY, "is_match"]))
    sort_key = "struct(reviewed_at, review_id)"
    return completed_reviews.groupBy(*PAIR_KEY).agg(
        *aliased_columns(
            verdict=f"max_by(is_match, {sort_key})", decided=f"max({sort_key})"
        )
    )


def apply_review_corrections(
    totals: DataFrame, links: DataFrame, companies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each name in ``totals`` with its matched company before and after applying review verdicts.

    The most recently approved company takes precedence. Otherwise the link is kept unless it was rejected, with no
    fallback to the next-best candidate. Verdicts on companies without an account in the market are ignored.
    """
    matched = checkpoint(links.selectExpr(*NAME_KEY, "company_name AS matched_company"))
    verdicts = lookup_join(
        get_latest_verdicts(reviews),
        companies.select(*COMPANY_KEY),
        COMPANY_KEY,
        "semi",
    )
    corrections = (
        lookup_join(verdicts, matched, NAME_KEY)
        .groupBy(*NAME_KEY)
        .agg(
            *aliased_columns(
                approved="max_by(company_name, decided) FILTER (WHERE verdict)",
                refused="bool_or(NOT verdict AND company_name = matched_company)",
            )
        )
    )
    outcome = """CASE WHEN company_name <=> matched_company THEN IF(approved IS NULL, 'unchanged', 'confirmed')
                      WHEN matched_company IS NULL THEN 'added'
                      WHEN company_name IS NULL THEN 'removed' ELSE 'replaced' END AS outcome"""
    names = (
        totals.dropna(subset=list(NAME_KEY))
        .join(matched, list(NAME_KEY), "left")
        .join(corrections, list(NAME_KEY), "left")
    )
    corrected = names.withColumn(
        "company_name", expr("coalesce(approved, IF(refused, NULL, matched_company))")
    )
    return with_crm_id(corrected, companies).selectExpr(
        *NAME_KEY,
        "matched_company",
        "company_name",
        "crm_id",
        outcome,
        "transaction_rows",
        "total_spend",
    )


def match_quality(verdicts: DataFrame, links: DataFrame) -> DataFrame:
    """Compute precision, recall and accuracy of ``links`` against ``verdicts``, per market and overall (null market)."""
    predictions = links.selectExpr(*NAME_KEY, "company_name AS linked_company")
    labeled = lookup_join(verdicts, predictions, NAME_KEY).selectExpr(
        "explode(array(market, NULL)) AS market",
        "verdict",
        "company_name <=> linked_company AS predicted",
    )
    # An all-null placeholder affects no metric and ensures the overall row exists even when there are no verdicts.
    placeholder = verdicts.sparkSession.sql(
        "SELECT string(NULL), boolean(NULL), boolean(NULL)"
    )
    return (
        labeled.union(placeholder)
        .groupBy("market")
        .agg(
            *aliased_columns(
                true_positives="count_if(predicted AND verdict)",
                false_positives="count_if(predicted AND NOT verdict)",
                false_negatives="count_if(NOT predicted AND verdict)",
                true_negatives="count_if(NOT predicted AND NOT verdict)",
                match_precision=ratio(
                    "count_if(predicted AND verdict)", "count_if(predicted)"
                ),
                match_recall=ratio(
                    "count_if(predicted AND verdict)", "count_if(verdict)"
                ),
                accuracy=ratio("count_if(predicted = verdict)", "count(verdict)"),
            )
        )
    )


def fuzzy_threshold_sweep(
    reviews: DataFrame,
    score_thresholds: Sequence[int] = range(70, 101, 5),
    jaccard_percents: Sequence[int] = range(40, 81, 10),
) -> DataFrame:
    """Compute precision and recall of the fuzzy match criteria for each threshold combination, scoring each pair once."""
    pairs = (
        reviews.filter("is_match IS NOT NULL")
        .groupBy("merchant_name", "company_name")
        .agg(*aliased_columns(reviews="count(*)", matches="count_if(is_match)"))
    )
    # Validate at the strictest Jaccard threshold, then add the lower ones. A pair that fails with Jaccard 1 has empty names.
    scored = validate_pairs(spread(pairs), jaccard=1.0, raw_score="score")
    threshold_counts = scored.groupBy(
        *aliased_columns(
            reached=f"filter(array({', '.join(map(str, score_thresholds))}), t -> score >= t)",
            allowed=f"""filter(array({", ".join(map(str, jaccard_percents))}),
                               p -> is_valid OR (jaccard < 1 AND jaccard >= p / 100))""",
        )
    ).agg(*aliased_columns(reviews="sum(reviews)", matches="sum(matches)"))
    meets_thresholds = "array_contains(c.reached, score_threshold) AND array_contains(c.allowed, jaccard_percent)"
    return (
        threshold_counts.agg(
            *aliased_columns(
                cells="collect_list(struct(*))", all_matches="sum(matches)"
            )
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, score_thresholds))})) AS score_threshold",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, jaccard_percents))})) AS jaccard_percent",
        )
        .select(
            "score_threshold",
            "jaccard_percent",
            *aliased_columns(
                accepted=f"aggregate(cells, 0L, (n, c) -> n + IF({meets_thresholds}, c.reviews, 0))",
                true_positives=f"aggregate(cells, 0L, (n, c) -> n + IF({meets_thresholds}, c.matches, 0))",
                match_precision=ratio("true_positives", "accepted"),
                match_recall=ratio("true_positives", "all_matches"),
            ),
        )
    )


def sample_links_for_review(
    links: DataFrame, per_market: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of each market's links for manual review, with sampling weights.

    Links are drawn by a seeded hash of their names, so the sample does not depend on row order or partitioning.
    """
    links = checkpoint(links.select(*PAIR_KEY, "score"))
    sample_hash = expr(f"xxhash64({seed}L, market, merchant_name)")
    sampled = top_k_per_group(
        links, ["market"], [sample_hash, "merchant_name"], per_market
    )
    market_counts = links.groupBy("market").agg(
        *aliased_columns(market_links="count(*)")
    )
    return sampled.join(market_counts, "market").selectExpr(
        *PAIR_KEY,
        "score",
        "market_links",
        f"market_links / least(market_links, {per_market}) AS weight",
    )
