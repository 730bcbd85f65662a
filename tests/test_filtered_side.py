"""A bucket join applies the key filter to its larger side."""

from pyspark.sql.functions import lit

from spendlink.operators.joins import BucketJoinSide, Size, bucket_join
from spendlink.operators.key_filter import KeyFilter
from tests.helpers import broadcast_threshold, collect_sorted


def test_filters_larger_index_before_shuffle_when_batch_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    batch = spark.range(1_000).selectExpr("id * 50 AS bucket", "id AS name")
    index = spark.range(50_000).selectExpr("id AS bucket", "id AS company")
    filtered_dfs = []
    original_passed = KeyFilter.passed
    monkeypatch.setattr(
        KeyFilter,
        "passed",
        lambda *args: filtered_dfs.append(original_passed(*args)) or filtered_dfs[-1],
    )
    with broadcast_threshold(spark, 10_000):
        join_sides = (
            BucketJoinSide(side, lambda df: df, Size.of(side))
            for side in (batch, index)
        )
        assert collect_sorted(bucket_join(*join_sides, lit(True))) == [
            (n, 50 * n) for n in range(1_000)
        ]
        assert (
            filtered_dfs[0].columns == index.columns and filtered_dfs[0].count() < 2_500
        )
