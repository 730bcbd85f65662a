"""Queries that train ML models on historical data and apply them to later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlink.functions.dates import date_literal
from spendlink.learning import categories, logistic, merchants, name_pairs, segments
from spendlink.matching.settings import MatchSettings
from spendlink.queries.inputs import Inputs, create_scratch_warehouse
from spendlink.session import run_concurrently
from spendlink.sources.checkpoints import make_scratch_path
from spendlink.sources.sinks import publish_table

_HOLDOUT_START_DATE = date(2025, 7, 1)


def _train_pair_scorer(inputs: Inputs, train_before: date) -> logistic.Model:
    training_reviews = inputs.read("match_reviews").filter(
        f"reviewed_at < {date_literal(train_before)}"
    )
    return name_pairs.train_pair_scorer(
        training_reviews, make_scratch_path(inputs.spark, "pair-scorer")
    )


def learn_pair_scorer(
    spark: SparkSession, folder: str, train_before: date = _HOLDOUT_START_DATE
) -> DataFrame:
    """Train on reviews before ``train_before`` and predict the match probability of each holdout pair."""
    inputs = Inputs(spark, folder)
    holdout_reviews = inputs.read("match_reviews").filter(
        f"reviewed_at >= {date_literal(train_before)}"
    )
    return name_pairs.score_pairs(
        holdout_reviews, _train_pair_scorer(inputs, train_before)
    ).selectExpr(
        "review_id",
        "match_probability",
        "match_probability >= 0.5 AS predicted_match",
        "is_match",
    )


def learned_name_match(
    spark: SparkSession,
    folder: str,
    train_before: date = _HOLDOUT_START_DATE,
    settings: MatchSettings = MatchSettings(exact_neighbors=False),
    min_cosine: float = 0.5,
) -> DataFrame:
    """Link merchant names with a model trained on reviewed pairs and publish the results, including unmatched names."""
    inputs = Inputs(spark, folder)
    names, companies = inputs.match_sides()
    candidate_pairs, model = run_concurrently(
        spark,
        lambda: name_pairs.generate_candidate_pairs(
            names, companies, inputs.vectors(), settings, min_cosine
        ),
        lambda: _train_pair_scorer(inputs, train_before),
    )
    links = name_pairs.learned_name_match(names, companies, candidate_pairs, model)
    return publish_table(create_scratch_warehouse(spark), "learned_links", links)


def predict_merchant_churn(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 9, 30)
) -> DataFrame:
    """Predict the probability that each active domain has no transactions in the 90 days after the cutoff."""
    transactions = Inputs(spark, folder).transactions()
    return merchants.predict_merchant_churn(
        transactions, cutoff, make_scratch_path(spark, "churn-model")
    )


def score_conversion_leads(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 12, 31)
) -> DataFrame:
    """Predict the probability that each unmanaged domain becomes managed in the year after the cutoff."""
    enriched = Inputs(spark, folder).enriched()
    return merchants.score_conversion_leads(
        enriched, cutoff, make_scratch_path(spark, "conversion-model")
    )


def impute_merchant_category(
    spark: SparkSession, folder: str, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict a category for each new or uncategorized merchant name."""
    transactions = Inputs(spark, folder).transactions()
    return categories.impute_merchant_category(
        transactions, train_before, make_scratch_path(spark, "category-model")
    )


def cluster_name_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored name vectors into twenty segments, publish the centroids and return each name's assignment."""
    assignments, centroids = segments.cluster_names(Inputs(spark, folder).vectors())
    publish_table(create_scratch_warehouse(spark), "name_segment_centers", centroids)
    return assignments
