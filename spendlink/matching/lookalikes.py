"""Similarity joins that find all clean name pairs that have overlapping words or pass validation, without a cross join.

``clean_names`` holds distinct ``market`` and ``clean_name`` rows, and is scanned more than once. If it also has an
``is_company`` column, only merchant-company pairs are returned, with the merchant on the left. Otherwise it is
self-joined, and the name that sorts first is on the left.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns
from spendlink.functions.names import word_jaccard, distinct_words
from spendlink.matching.blocks import union_names
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import block_candidates
from spendlink.matching.pairs import (
    NEAR_IDENTICAL_SCORE,
    normalize_names,
    validate_clean_pairs,
)
from spendlink.operators.joins import BucketJoinSide, bucket_join, lookup_join, spread
from spendlink.session import run_concurrently
from spendlink.sources.checkpoints import checkpoint

CLEAN_NAME_KEYS = ("market", "clean_name")
CLEAN_PAIR_KEYS = ("market", "left_clean", "right_clean")


def find_overlapping_name_pairs(
    clean_names: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return all pairs with a word Jaccard score of at least ``min_jaccard``, with that score. Self-pairs are excluded.

    Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008): words are
    sorted by ascending frequency, and two names can only reach the threshold if their prefixes share a word. This keeps
    frequent words from generating candidate pairs.
    """
    is_bipartite = "is_company" in clean_names.columns
    side = "is_company" if is_bipartite else "false"
    tokens = clean_names.selectExpr(
        *CLEAN_NAME_KEYS,
        f"{side} AS side",
        f"explode({distinct_words('clean_name')}) AS word",
    )
    sorted_tokens = checkpoint(
        lookup_join(
            tokens,
            tokens.groupBy("market", "word").count(),
            ["market", "word"],
            rescan=True,
        )
        .groupBy(*CLEAN_NAME_KEYS, "side")
        .agg(
            *aliased_columns(words="sort_array(collect_list(struct(count, word))).word")
        )
    )

    def bucket_by_prefix(
        alias: str, min_overlap: float, longer_side: str
    ) -> BucketJoinSide:
        max_unmatched = f"size(words) - int(ceil(size(words) * {min_overlap - 1e-9}D))"
        buckets = f"transform(slice(words, 1, {max_unmatched} + 1), word -> xxhash64(market, {longer_side}, word))"
        return BucketJoinSide(
            sorted_tokens,
            lambda df: df.selectExpr(
                f"struct(*) AS {alias}", f"explode({buckets}) AS bucket"
            ),
        )

    # The name with fewer words must share a larger fraction of them, so a shorter prefix is enough.
    longer = bucket_by_prefix("longer", min_jaccard, "side")
    shorter = bucket_by_prefix(
        "shorter", 2 * min_jaccard / (1 + min_jaccard), f"side != {is_bipartite}"
    )
    sort_key = "(size({0}.words), {0}.clean_name, {0}.side)"
    similarity = word_jaccard("shorter.words", "longer.words")
    join_condition = expr(
        f"{sort_key.format('shorter')} < {sort_key.format('longer')} AND {similarity} >= {min_jaccard}D"
    )
    pair = "struct(shorter.side, shorter.clean_name), struct(longer.side, longer.clean_name)"
    output_columns = aliased_columns(
        left_clean=f"least({pair}).clean_name",
        right_clean=f"greatest({pair}).clean_name",
        jaccard=similarity,
    )
    return (
        bucket_join(longer, shorter, join_condition)
        .select("longer.market", *output_columns)
        .distinct()
    )


def find_valid_name_pairs(clean_names: DataFrame, min_jaccard: float) -> DataFrame:
    """Return all pairs that pass validation, including exact matches, with the columns that ``validate_pairs`` adds."""
    is_bipartite = "is_company" in clean_names.columns
    left, right = (
        clean_names.filter(side) if is_bipartite else clean_names
        for side in ("NOT is_company", "is_company")
    )
    # A valid pair below the Jaccard threshold is near-identical, or one name is a word subset or substring of the other.
    tolerance = replace(
        Tolerance.for_score(NEAR_IDENTICAL_SCORE), shared_words=1.0, contained=1.0
    )
    fuzzy_pairs, jaccard_pairs = run_concurrently(
        clean_names.sparkSession,
        lambda: block_candidates(
            left.selectExpr("market", "clean_name AS merchant_name"),
            right.selectExpr("market", "clean_name AS company_name"),
            tolerance,
        ),
        lambda: find_overlapping_name_pairs(clean_names, min_jaccard),
    )
    candidates = (
        jaccard_pairs.select(*CLEAN_PAIR_KEYS)
        .union(fuzzy_pairs)
        .filter(f"{is_bipartite} OR left_clean <= right_clean")
    )
    return validate_clean_pairs(
        spread(candidates, *CLEAN_PAIR_KEYS).distinct(), min_jaccard
    ).filter("is_valid")


def filter_linkable_names(
    names: DataFrame, companies: DataFrame, min_jaccard: float
) -> DataFrame:
    """Keep the names that pass validation with at least one company in their market. Only these can be linked."""
    cleaned = checkpoint(
        normalize_names(spread(union_names(names, companies)), "name").filter(
            "clean_name != ''"
        )
    )
    valid_pairs = find_valid_name_pairs(cleaned.drop("name").distinct(), min_jaccard)
    linkable_keys = valid_pairs.selectExpr(
        "market", "left_clean AS clean_name"
    ).distinct()
    linkable_names = lookup_join(
        cleaned.filter("NOT is_company"),
        linkable_keys,
        CLEAN_NAME_KEYS,
        "semi",
        rescan=True,
    )
    return linkable_names.selectExpr("market", "name AS merchant_name")
