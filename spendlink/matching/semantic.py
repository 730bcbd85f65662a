"""The second matching pass: retrieve companies by vector, rerank them, and link the best valid one."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, expr, row_number
from pyspark.sql.types import DoubleType

from spendlink.functions.names import clean_name
from spendlink.matching.blocks import (
    NAME_KEY,
    PAIR_KEY,
    restrict_to_shared_markets,
    with_crm_id,
)
from spendlink.matching.neighbors import approx_knn_join, knn_join
from spendlink.matching.pairs import prefilter_pairs, validate_pairs
from spendlink.matching.screening import screened_names
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.operators.ordering import first_row_per_group

# Loads a model and returns a function from arrays of clean merchant and company names to one score per pair.
PairScorer = Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Without a pair scorer the cosine stands in, stretched to the range of the logits that such models give.
_COSINE_SCALE = 20
_COSINE_SHIFT = 10

_ROUNDED_HYBRID_SCORE = "round(hybrid_score, 6)"


def retrieve_candidates(
    names: DataFrame,
    companies: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Each name's nearest company, and its further neighbors as far as they could still be linked."""
    if not isinstance(vectors, DataFrame):
        # Encoding is costly, so it is spared the names that have no company to meet.
        names = restrict_to_shared_markets(names, companies)
    search = knn_join if settings.exact_neighbors else approx_knn_join
    return search(
        names,
        companies,
        vectors,
        settings.neighbors,
        _min_required_cosine(settings, scorer),
    )


def _min_required_cosine(settings: MatchSettings, scorer: PairScorer | None) -> float:
    """Below this, the stand-in scorer cannot reach the hybrid threshold even with perfect spelling."""
    if scorer or not settings.semantic_weight:
        return -1.0
    rerank = (
        settings.hybrid_threshold - 1e-6 - settings.fuzzy_weight
    ) / settings.semantic_weight
    return (rerank + _COSINE_SHIFT) / _COSINE_SCALE


def rerank_pairs(neighbors: DataFrame, scorer: PairScorer | None = None) -> DataFrame:
    """Add ``rerank_score``, which is used as the scorer gives it and is not a probability."""
    if scorer is None:
        return neighbors.withColumn(
            "rerank_score", expr(f"{_COSINE_SCALE} * cosine - {_COSINE_SHIFT}")
        )

    @arrow_udf(DoubleType())
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        predict = scorer()
        for sides in batches:
            yield pa.array(
                np.asarray(
                    predict(*(names.to_numpy(zero_copy_only=False) for names in sides)),
                    float,
                )
            )

    # Being declared nondeterministic, the model is run once and not again for each filter on its score.
    clean_names = [
        expr(clean_name(column)) for column in ("merchant_name", "company_name")
    ]
    return neighbors.withColumn(
        "rerank_score", score.asNondeterministic()(*clean_names)
    )


def hybrid_score(
    reranked: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``hybrid_score``, the weighted sum of ``rerank_score`` and the raw names' ``fuzzy_score``."""
    blend = f"{settings.semantic_weight}D * rerank_score + {settings.fuzzy_weight}D * fuzzy_score / 100"
    return reranked.withColumn("hybrid_score", expr(blend))


def _candidate_sort_order() -> list:
    return [expr(_ROUNDED_HYBRID_SCORE).desc(), "neighbor_rank"]


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Add ``hybrid_rank`` among a name's few candidates; ties go to the nearer neighbor."""
    return scored.withColumn(
        "hybrid_rank",
        row_number().over(
            Window.partitionBy(*NAME_KEY).orderBy(*_candidate_sort_order())
        ),
    )


def link_neighbors(
    neighbors: DataFrame,
    companies: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Link each name to its best neighbor among those that score enough and validate."""
    hopeful = neighbors.filter(f"cosine >= {_min_required_cosine(settings, scorer)}D")
    hopeful = prefilter_pairs(hopeful, settings.jaccard_threshold)
    # Validation comes first, so that a pair scorer, which may be a large model, sees only pairs that can win.
    valid = validate_pairs(
        hopeful, jaccard=settings.jaccard_threshold, raw_score="fuzzy_score"
    ).filter("is_valid")
    scored = hybrid_score(rerank_pairs(valid, scorer), settings)
    strong = scored.filter(f"{_ROUNDED_HYBRID_SCORE} >= {settings.hybrid_threshold}D")
    winners = first_row_per_group(strong, NAME_KEY, _candidate_sort_order()).select(
        *PAIR_KEY, "hybrid_score"
    )
    return with_crm_id(winners, companies).select(*PAIR_KEY, "crm_id", "hybrid_score")


def semantic_match(
    names: DataFrame,
    companies: DataFrame,
    vectors: VectorSource | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> DataFrame:
    """Link names by vector search. Unlike in the spelling pass, an invalid favorite gives way to the next.

    Most names pass validation with no company at all. ``screened_names`` keeps them from an encoder and from the
    search of a large market, which loses no link.
    """
    names = screened_names(names, companies, vectors, settings.jaccard_threshold)
    return link_neighbors(
        retrieve_candidates(names, companies, vectors, settings, scorer),
        companies,
        settings,
        scorer,
    )
