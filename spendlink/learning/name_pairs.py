"""Train a name-matching classifier on manual reviews, in place of hand-tuned weights and thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.functions.names import character_ngrams, clean_name, distinct_words
from spendlink.learning import logistic
from spendlink.matching.blocks import COMPANY_KEY, NAME_KEY, PAIR_KEY, with_crm_id
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import block_candidates
from spendlink.matching.neighbors import approx_knn_join, knn_join
from spendlink.matching.settings import MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.operators.joins import spread
from spendlink.operators.ordering import first_row_per_group
from spendlink.session import run_concurrently


def _containment_ratio(left: str, right: str) -> str:
    return f"try_divide(size(array_intersect({left}, {right})), size({left}))"


def _levenshtein_similarity(left: str, right: str) -> str:
    return f"1 - try_divide(levenshtein({left}, {right}), greatest(length({left}), length({right})))"


# ``brand`` is the first word of the name after any leading "the", ``solid`` is the name without spaces, and ``bones``
# is ``solid`` without vowels, which mirrors how card terminals abbreviate names.
_FEATURES = (
    "merchant_name = company_name AND left_clean != ''",
    "left_solid = right_solid AND left_solid != ''",
    "left_solid = '' OR right_solid = ''",
    "try_divide(shared_words, size(left_words) + size(right_words) - shared_words)",
    "try_divide(shared_words, size(left_words))",
    "try_divide(shared_grams, size(left_grams))",
    "try_divide(shared_grams, size(right_grams))",
    _containment_ratio(
        f"array_distinct({character_ngrams('right_brand', 3)})", "left_grams"
    ),
    _levenshtein_similarity("left_solid", "right_solid"),
    _levenshtein_similarity("left_bones", "right_bones"),
    _levenshtein_similarity("left_brand", "right_brand"),
    "right_brand != '' AND contains(left_solid, right_brand)",
    "length(left_bones) > 3 AND contains(right_bones, left_bones)",
    "length(right_bones) > 3 AND contains(left_bones, right_bones)",
    # The same brand in a different line of business is usually a different company.
    """left_brand = right_brand
        AND greatest(try_divide(shared_grams, size(left_grams)), try_divide(shared_grams, size(right_grams))) < 0.75""",
)


def _with_normalized_names(df: DataFrame, side: str, name_col: str) -> DataFrame:
    derived_cols = {
        f"{side}_words": distinct_words(f"{side}_clean"),
        f"{side}_brand": f"regexp_extract({side}_clean, '^(?:the )?([^ ]*)', 1)",
        f"{side}_solid": f"replace({side}_clean, ' ', '')",
        f"{side}_bones": f"translate({side}_solid, 'aeiou', '')",
        f"{side}_grams": f"array_except({character_ngrams(f'{side}_solid', 3)}, array(''))",
    }
    return df.selectExpr("*", f"{clean_name(name_col)} AS {side}_clean").select(
        "*", *aliased_columns(**derived_cols)
    )


def _compute_pair_features(
    pairs: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols`` and ``features`` for pairs that already have the normalized merchant name columns."""
    overlap_cols = {
        f"shared_{token_type}": f"size(array_intersect(left_{token_type}, right_{token_type}))"
        for token_type in ("words", "grams")
    }
    normalized_df = _with_normalized_names(pairs, "right", "company_name").select(
        "*", *aliased_columns(**overlap_cols)
    )
    return normalized_df.select(
        *map(quoted, passthrough_cols), logistic.feature_array(_FEATURES)
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    return _compute_pair_features(
        _with_normalized_names(pairs, "left", "merchant_name"), pairs.columns
    )


def train_pair_scorer(reviews: DataFrame, path: str) -> logistic.Model:
    """Train on the labeled reviews. Multiple reviews of the same pair are aggregated into one weighted example."""
    pairs = (
        reviews.filter("is_match IS NOT NULL")
        .groupBy("merchant_name", "company_name")
        .agg(*aliased_columns(label="avg(int(is_match))", weight="count(*)"))
    )
    return logistic.train(_with_features(spread(pairs)), len(_FEATURES), path)


def score_pairs(pairs: DataFrame, model: logistic.Model) -> DataFrame:
    """Add ``match_probability``, which depends only on ``merchant_name`` and ``company_name``."""
    return logistic.with_probability(_with_features(pairs), model, "match_probability")


def generate_candidate_pairs(
    names: DataFrame,
    companies: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = MatchSettings(exact_neighbors=False),
    min_cosine: float = 0.5,
) -> DataFrame:
    """Generate the candidate pairs to score. Both inputs are read twice.

    Candidates are all pairs that can reach ``settings.fuzzy_threshold``, plus each name's ``settings.neighbors``
    nearest companies with a cosine similarity of at least ``min_cosine``. ``settings.exact_neighbors`` selects exact
    or approximate nearest-neighbor search.
    """
    knn_search = knn_join if settings.exact_neighbors else approx_knn_join
    tolerance = Tolerance.for_score(settings.fuzzy_threshold).finely_split()
    spelling_pairs, vector_pairs = run_concurrently(
        names.sparkSession,
        lambda: block_candidates(names, companies.select(*COMPANY_KEY), tolerance),
        lambda: knn_search(
            names, companies, vectors, settings.neighbors, min_cosine
        ).select(*PAIR_KEY),
    )
    # Repartition by name so that selecting the best match per name needs no further shuffle.
    return spread(vector_pairs.union(spelling_pairs), *NAME_KEY).distinct()


def learned_name_match(
    names: DataFrame,
    companies: DataFrame,
    pairs: DataFrame,
    model: logistic.Model,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each name with its most probable company in ``pairs``, or nulls if none reaches ``min_probability``."""
    # Group by name so that each merchant name is normalized once rather than once per candidate company.
    grouped_df = pairs.groupBy(*NAME_KEY).agg(
        *aliased_columns(company_names="collect_list(company_name)")
    )
    normalized_df = _with_normalized_names(
        grouped_df, "left", "merchant_name"
    ).withColumn("company_name", explode("company_names"))
    scored_df = logistic.with_probability(
        _compute_pair_features(normalized_df, PAIR_KEY), model, "match_probability"
    )
    best_matches = first_row_per_group(
        scored_df, NAME_KEY, [desc("match_probability"), "company_name"]
    )
    links = with_crm_id(
        best_matches.filter(f"match_probability >= {min_probability}D"), companies
    )
    return names.join(links, list(NAME_KEY), "left").select(
        *PAIR_KEY, "crm_id", "match_probability"
    )
