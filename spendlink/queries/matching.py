"""Queries for the individual name matching steps and for match quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendlink.matching import (
    blocks,
    evaluation,
    fuzzy,
    neighbors,
    pairs,
    resolve,
    semantic,
    vectors,
)
from spendlink.matching.blocks import NAME_KEY, PAIR_KEY
from spendlink.matching.pretrained import get_configured_models, get_model_names
from spendlink.operators.joins import lookup_join, spread
from spendlink.queries.inputs import Inputs
from spendlink.sources.checkpoints import checkpoint


def _get_distinct_names(inputs: Inputs) -> DataFrame:
    merchants = inputs.transactions().selectExpr("merchant_name AS raw_name").distinct()
    companies = inputs.raw_accounts().select("company_name").distinct()
    return spread(merchants.union(companies).dropna(), "raw_name").distinct()


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every merchant and company name."""
    return pairs.normalize_names(_get_distinct_names(Inputs(spark, folder)), "raw_name")


def score_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fuzzy match score for each reviewed pair."""
    return pairs.score_fuzzy(Inputs(spark, folder).read("match_reviews")).select(
        "review_id", "score"
    )


def validate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result and deciding rule for each reviewed pair."""
    validation_results = pairs.validate_pairs(
        Inputs(spark, folder).read("match_reviews")
    )
    return validation_results.select(
        "review_id", "jaccard", "clean_score", "rule", "is_valid"
    )


def market_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the names, companies and possible pairs in each market block."""
    inputs = Inputs(spark, folder)
    return blocks.market_blocks(inputs.transactions(), inputs.accounts())


def fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant name's best fuzzy company match, if it meets the threshold and passes validation."""
    return fuzzy.fuzzy_match(*Inputs(spark, folder).match_sides())


def approx_fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Run fuzzy matching on a reduced candidate set, at a small cost in recall."""
    return fuzzy.approx_fuzzy_match(*Inputs(spark, folder).match_sides())


def embed_names(
    spark: SparkSession, folder: str, encoder: vectors.Encoder | None = None
) -> DataFrame:
    """Compute an embedding for every merchant and company name."""
    return vectors.embed_names(
        _get_distinct_names(Inputs(spark, folder)), "raw_name", encoder
    )


def unit_name_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid stored vector for each name, L2-normalized."""
    return vectors.l2_normalize(Inputs(spark, folder).vectors()).drop("embedding")


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest companies to each merchant name within its market, using exact k-NN search."""
    inputs = Inputs(spark, folder)
    return neighbors.knn_join(*inputs.match_sides(), inputs.vectors())


def approx_knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find each merchant name's approximate nearest companies, probing only the index cells its vector maps to."""
    inputs = Inputs(spark, folder)
    return neighbors.approx_knn_join(*inputs.match_sides(), inputs.vectors())


def rerank_pairs(
    spark: SparkSession, folder: str, scorer: semantic.PairScorer | None = None
) -> DataFrame:
    """Rescore each name's nearest companies and rank them by a hybrid of the reranker and fuzzy scores."""
    scored_pairs = pairs.score_fuzzy(knn_join(spark, folder), output="fuzzy_score")
    ranked_pairs = semantic.rank_candidates(
        semantic.hybrid_score(semantic.rerank_pairs(scored_pairs, scorer))
    )
    return ranked_pairs.select(
        *PAIR_KEY, "rerank_score", "fuzzy_score", "hybrid_score", "hybrid_rank"
    )


def semantic_match(
    spark: SparkSession,
    folder: str,
    encoder: vectors.Encoder | None = None,
    scorer: semantic.PairScorer | None = None,
) -> DataFrame:
    """Link names by vector search, reranking and validation, using the stored vectors unless an encoder is given."""
    inputs = Inputs(spark, folder)
    return semantic.semantic_match(
        *inputs.match_sides(), encoder or inputs.vectors(), scorer=scorer
    )


def pretrained_semantic_match(spark: SparkSession, folder: str) -> DataFrame:
    """Link names that have no fuzzy match, using the models configured on the session or the fallback models."""
    encoder, scorer = get_configured_models(spark)
    names, companies = Inputs(spark, folder).match_sides()
    unmatched_names = checkpoint(
        resolve.get_unmatched_names(names, fuzzy.fuzzy_match(names, companies))
    )
    links = semantic.semantic_match(unmatched_names, companies, encoder, scorer=scorer)
    return links.withColumns(
        {column: lit(model) for column, model in get_model_names(spark).items()}
    )


def name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linked merchant name with its company and the matching pass that linked it."""
    inputs = Inputs(spark, folder)
    return resolve.link_names(
        inputs.transactions(), inputs.accounts(), inputs.vectors()
    )


def unmatched_name_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names left unmatched by both passes, with their spend and nearest company."""
    inputs = Inputs(spark, folder)
    return resolve.unmatched_name_queue(
        inputs.transactions(), inputs.accounts(), inputs.vectors()
    )


def match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name count, transaction count and spend linked by each matching pass, per market."""
    inputs = Inputs(spark, folder)
    totals = checkpoint(resolve.name_totals(inputs.transactions()))
    return evaluation.match_coverage(
        totals, resolve.link_names(totals, inputs.accounts(), inputs.vectors())
    )


def match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the matcher's precision, recall and accuracy on reviewed pairs whose merchant name has transactions."""
    inputs = Inputs(spark, folder)
    merchant_names = blocks.get_distinct_names(inputs.transactions())
    labeled_pairs = checkpoint(
        lookup_join(
            evaluation.get_latest_verdicts(inputs.read("match_reviews")),
            merchant_names,
            NAME_KEY,
            "semi",
        )
    )
    # Names are linked independently of each other, so only the reviewed names need to be matched.
    return evaluation.match_quality(
        labeled_pairs,
        resolve.link_names(labeled_pairs, inputs.accounts(), inputs.vectors()),
    )


def fuzzy_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall over a grid of fuzzy score and token overlap thresholds."""
    return evaluation.fuzzy_threshold_sweep(Inputs(spark, folder).read("match_reviews"))


def link_review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of twenty fuzzy matches per market for auditing."""
    return evaluation.sample_links_for_review(fuzzy_match(spark, folder), seed=seed)
