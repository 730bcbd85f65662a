"""Tests for the ML models: holdout accuracy, no leakage of future data, and valid output on edge-case rows."""

from datetime import date

import numpy as np
import pytest

from spendlink.learning import merchants, segments
from spendlink.matching import evaluation
from spendlink.queries import models
from spendlink.queries.inputs import Inputs
from tests.helpers import (
    area_under_roc,
    assert_df_equal,
    create_df,
    collect_sorted,
    get_sql_model,
)


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_pair_scorer_predicts_holdout_verdicts(spark, folder):
    scored = (
        models.learn_pair_scorer(spark, folder).toPandas().dropna(subset="is_match")
    )
    assert area_under_roc(scored.match_probability, scored.is_match) >= 0.9
    assert (scored.predicted_match == scored.is_match).mean() >= 0.82


def test_learned_links_agree_with_holdout_verdicts(spark, folder):
    links = models.learned_name_match(spark, folder)
    holdout_reviews = (
        Inputs(spark, folder).read("match_reviews").where("reviewed_at >= '2025-07-01'")
    )
    verdicts = evaluation.get_latest_verdicts(holdout_reviews).join(
        links, ["market", "merchant_name"], "semi"
    )
    overall = evaluation.match_quality(verdicts, links).where("market IS NULL").first()
    assert overall.match_precision >= 0.85
    assert overall.match_recall >= 0.7


def test_churn_model_meets_auc_threshold(spark, folder):
    scored = models.predict_merchant_churn(spark, folder).toPandas()
    assert area_under_roc(scored.churn_probability, scored.churned) >= 0.72


def test_conversion_model_meets_auc_threshold(spark, folder):
    scored = models.score_conversion_leads(spark, folder).toPandas()
    assert area_under_roc(scored.conversion_probability, scored.converted) >= 0.65


def test_category_imputation_meets_accuracy_threshold_on_new_names(spark, folder):
    predictions = (
        models.impute_merchant_category(spark, folder)
        .toPandas()
        .dropna(subset="known_category")
    )
    assert (predictions.predicted_category == predictions.known_category).mean() >= 0.68


def test_clusters_are_compact_and_report_distance_to_centroid(spark, folder):
    vectors = (
        get_sql_model(folder)
        .table("unit_name_vectors", "SELECT * FROM {} WHERE norm > 0")
        .to_pandas()
    )
    members = (
        models.cluster_name_vectors(spark, folder)
        .toPandas()
        .merge(vectors, how="outer", validate="1:1")
    )
    points = np.stack(members.unit_vector)
    cluster_ids = members.cluster_id.to_numpy()
    centroids = np.stack(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(20)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert members.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(cluster_ids)), cluster_ids], abs=1e-8
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert members.distance.sum() <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_is_independent_of_parallelism(spark, data_dir, monkeypatch):
    vectors = Inputs(spark, str(data_dir / "sf0.01")).vectors()
    results = []
    for parallelism in (3, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        results.append(
            segments.cluster_names(vectors.repartition(parallelism))[0].toArrow()
        )
    assert_df_equal(*results)


@pytest.mark.parametrize(
    ("vectors", "clusters"),
    [([[1, 1]], 1), ([[1, 0], [2, 0], [0, 0]], 1), ([[1, 0], [0, 1]], 2)],
)
def test_clustering_handles_fewer_distinct_vectors_than_clusters(
    spark, vectors, clusters
):
    df = create_df(
        spark,
        "raw_name string, embedding array<float>",
        [(str(vector), vector) for vector in vectors],
    )
    members, centroids = segments.cluster_names(df)
    assert centroids.count() == clusters
    assert set(collect_sorted(members, "distance")) == {(0,)}


@pytest.mark.parametrize(
    "predict", [merchants.predict_merchant_churn, merchants.score_conversion_leads]
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, data_dir, tmp_path, predict
):
    df = Inputs(spark, str(data_dir / "sf0.01")).enriched()
    cutoff = date(2024, 12, 31)
    full = predict(df, cutoff, str(tmp_path / "full"))
    truncated = predict(
        df.where(df.txn_date <= cutoff).repartition(5), cutoff, str(tmp_path / "blind")
    )
    assert_df_equal(full.drop(full.columns[-1]), truncated.drop(truncated.columns[-1]))
    assert (tmp_path / "full" / "metadata").is_dir()


# Maps each model to its probability expression and the reference SQL for its model-independent columns.
FIXED_PARTS = {
    models.learn_pair_scorer: (
        "match_probability",
        "SELECT review_id, is_match FROM match_reviews WHERE reviewed_at >= '2025-07-01'",
    ),
    models.learned_name_match: (
        "IF(crm_id IS NULL AND company_name IS NULL, int(match_probability IS NULL) - 1, match_probability)",
        "SELECT DISTINCT transaction_market AS market, merchant_name FROM {} WHERE market || merchant_name NOTNULL",
    ),
    models.predict_merchant_churn: (
        "churn_probability",
        """SELECT merchant_domain, (min(age) FILTER (age >= 0))::INT AS days_since_last_transaction,
                  count(*) FILTER (age BETWEEN -90 AND -1) = 0 AS churned
           FROM (SELECT *, DATE '2025-09-30' - txn_date AS age FROM {} WHERE merchant_domain NOTNULL)
           GROUP BY 1 HAVING days_since_last_transaction <= 90""",
    ),
    models.score_conversion_leads: (
        "conversion_probability",
        """SELECT merchant_domain, count(crm_id) FILTER (year(txn_date) = 2025) > 0 AS converted
           FROM {} WHERE merchant_domain NOTNULL
           GROUP BY 1 HAVING min(year(txn_date)) < 2025 AND count(crm_id) FILTER (year(txn_date) < 2025) = 0""",
    ),
    models.impute_merchant_category: (
        "IF(predicted_category IN ('Dining', 'Travel'), confidence, NULL)",
        """SELECT merchant_name, first(kind ORDER BY kind IS NULL, uses DESC, kind) AS known_category
           FROM (SELECT merchant_name, merchant_category AS kind, count(*) AS uses, min(txn_date) AS since
                 FROM {} GROUP BY ALL)
           WHERE merchant_name NOTNULL
           GROUP BY 1 HAVING known_category IS NULL OR (min(since) < '2025-01-01') IS NOT TRUE""",
    ),
    models.cluster_name_vectors: (
        "distance / 4",
        "SELECT raw_name FROM unit_name_vectors WHERE norm > 0",
    ),
}
