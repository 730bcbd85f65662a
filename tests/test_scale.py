"""Tests for the skew-resistant operators and the physical plans of the main queries."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import asc_nulls_last, expr, lit, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from spendlink.matching.duplicates import account_families
from spendlink.operators.graphs import connected_components, propagate_labels
from spendlink.operators.joins import (
    BucketJoinSide,
    Limits,
    Lookup,
    Size,
    _compute_salt_grids,
    bucket_join,
    lookup_join,
    sparse_lookup_join,
    with_group_size,
)
from spendlink.operators.key_filter import KeyFilter
from spendlink.operators.marts import MARTS, build_all_marts
from spendlink.operators.ordering import (
    top_k_per_group,
    with_adjacent_value,
    with_global_row_number,
)
from spendlink.queries.catalog import discover_queries
from spendlink.queries.inputs import REPORT_DATE, Inputs
from tests.helpers import (
    assert_df_equal,
    broadcast_threshold,
    create_df,
    plan_of,
    collect_sorted,
    session_settings,
)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_avoids_skew_on_hot_and_null_keys(spark, as_if_large, how):
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert_df_equal(joined, df.join(lookup_df, "key", how))
    assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_lookup_join_matches_hot_key_across_key_types(
    spark, as_if_large, row_type, table_type
):
    df = spark.range(300).selectExpr(f"{row_type}(IF(id % 3 = 0, 2, id)) AS key", "id")
    lookup_df = spark.range(0, 300, 2).selectExpr(
        f"{table_type}(id) AS key", "-id AS value"
    )
    assert_df_equal(
        lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_join_matches_plain_join(spark, how):
    key_expr = "int(CASE id % 3 WHEN 0 THEN 20 WHEN 1 THEN id END) AS key"
    df = spark.range(0, 30_000, 1, 4).selectExpr("id AS filter_bits", key_expr)
    lookup_df = spark.range(0, 30_000, 20).selectExpr("id AS key", "-id AS value")
    with broadcast_threshold(spark, 10_000), session_settings(
        spark, {"spendlink.hot_key_rows": "20"}
    ):
        joined = sparse_lookup_join(df, lookup_df, ["key"], how)
        assert "filter_word" in plan_of(joined)
        assert_df_equal(joined, df.join(lookup_df, "key", how))


def test_lookup_does_not_broadcast_large_exploded_table(spark):
    lookup_df = spark.range(1).selectExpr("explode(sequence(id, 9999)) AS id")
    with session_settings(spark, {"spendlink.broadcast_bytes": "10000"}):
        joined = Lookup(lookup_df, ["id"]).join(spark.range(20_000), "semi")
        assert "Broadcast" not in plan_of(joined) and joined.count() == 10_000


def test_key_filter_has_no_false_negatives_and_few_false_positives_within_size_limit(
    spark,
):
    keys = spark.range(10_000)
    absent_keys = spark.range(10_000, 110_000)
    for max_bytes, max_false_positives in ((1_000_000, 1_500), (24_000, 10_000)):
        key_filter = KeyFilter.of(keys, "xxhash64(id)", 10_000, max_bytes)
        assert key_filter.words.count() * 24 <= max_bytes
        assert key_filter.rejected(keys).isEmpty()
        assert key_filter.passed(absent_keys).count() < max_false_positives
    assert not any(
        KeyFilter.of(keys, "xxhash64(id)", 10_000, max_bytes)
        for max_bytes in (-1, 0, 2_400)
    )


def test_key_filter_evaluates_expensive_key_once(spark):
    key_filter = KeyFilter.of(spark.range(100), "xxhash64(id)", 100, 10_000)
    df = spark.range(100).selectExpr("crc32(string(id)) AS id")
    assert [
        plan_of(filter_fn(df)).count("crc32")
        for filter_fn in (key_filter.passed, key_filter.rejected)
    ] == [1, 1]


def test_bucket_join_key_filter_preserves_all_pairs(spark):
    left = spark.range(9_000).selectExpr("IF(id % 30 = 0, 0, id) AS bucket", "id AS a")
    right = spark.range(0, 9_000, 7).selectExpr(
        "IF(id % 30 = 0, 0, id) AS bucket", "id AS b"
    )
    with broadcast_threshold(spark, 10_000), session_settings(
        spark, {"spendlink.hot_key_rows": "20"}
    ):
        joined = bucket_join(
            BucketJoinSide(left, lambda df: df),
            BucketJoinSide(right, lambda df: df),
            lit(True),
        )
        assert "filter_word" in plan_of(joined)
        assert_df_equal(joined, left.join(right, "bucket").drop("bucket"))


def test_bucket_join_avoids_shuffle_when_left_side_is_small(spark):
    left, right = (
        spark.range(size).selectExpr("id % 500 AS bucket", f"id AS n{size}")
        for size in (20, 9_000)
    )
    with session_settings(spark, {"spendlink.broadcast_bytes": "10000"}):
        small_side = BucketJoinSide(left, lambda df: df, Size.of(left))
        joined = bucket_join(
            small_side, BucketJoinSide(right, lambda df: df), lit(True)
        )
        assert "hashpartitioning" not in plan_of(joined)
        assert_df_equal(joined, left.join(right, "bucket").drop("bucket"))


def test_table_over_size_limit_is_not_broadcast(spark):
    lookup_df = spark.range(2_000).selectExpr("id", "repeat('x', 100) AS text")
    for limit, expect_broadcast in (("300000", True), ("200000", False)):
        with session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "1",
                "spendlink.broadcast_bytes": limit,
            },
        ):
            assert (
                "BroadcastExchange"
                in plan_of(lookup_join(spark.range(2_000), lookup_df, ["id"]))
            ) == expect_broadcast


@pytest.mark.parametrize("how", ["left", "anti"])
def test_lookup_join_avoids_shuffle_for_small_input_and_large_table(spark, how):
    df = create_df(spark, "id int", [(3,), (3,), (-1,), (None,)])
    lookup_df = spark.range(9_000).selectExpr("id", "-id AS n")
    with broadcast_threshold(spark, 1_000):
        joined = lookup_join(df, lookup_df, ["id"], how)
        assert "hashpartitioning" not in plan_of(joined)
        assert_df_equal(joined, df.join(lookup_df, "id", how))


def test_hot_bucket_is_split_across_tasks(spark, as_if_large):
    left, right = (
        spark.range(900).selectExpr("IF(id % 3 = 0, 0, id) AS bucket", f"id AS {name}")
        for name in "ab"
    )
    condition = expr("(a + b) % 7 = 0")
    joined = bucket_join(
        BucketJoinSide(left, lambda df: df),
        BucketJoinSide(right, lambda df: df),
        condition,
    )
    assert_df_equal(joined, left.join(right, "bucket").filter(condition).drop("bucket"))
    assert largest_task_share(joined) < 0.5


def test_all_hot_buckets_are_salted_within_pair_limit(spark, as_if_large):
    df = spark.range(18_000).selectExpr("IF(id < 600, -1, id % 1450) AS bucket", "id")
    left, right = (
        BucketJoinSide(df.toDF("bucket", name), lambda side: side) for name in "ab"
    )
    limits = Limits.of(spark)
    salt_grids = _compute_salt_grids(left, right, limits).join(
        df.groupBy("bucket").count(), "bucket"
    )
    assert salt_grids.count() == 1_451
    assert salt_grids.filter(
        f"count * count / left_tiles / right_tiles > {limits.pairs_per_task}"
    ).isEmpty()
    joined = bucket_join(left, right, lit(True))
    assert joined.count() == 600**2 + 1_450 * 12**2
    assert largest_task_share(joined) < 0.15


def test_group_size_avoids_skew_on_hot_key(spark, as_if_large):
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 5) AS key", "id"
    )
    result = with_group_size(df, "key", "size")
    assert_df_equal(
        result, df.selectExpr("*", "count(*) OVER (PARTITION BY key) AS size")
    )
    assert largest_task_share(result) < 0.1


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, hash(id) % 50) AS value"
    )
    numbered = with_global_row_number(df, [asc_nulls_last("value"), "id"])
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted(df, "value", "id"), 1)
    ]
    assert collect_sorted(numbered, "position", "value", "id") == expected
    assert largest_task_share(numbered) < 0.25


def test_global_row_number_preserves_columns_with_any_name(spark):
    df = spark.range(2).selectExpr(
        "id", "'a' AS range_no", "'b' AS ROW_IN_RANGE", "'c' AS `a.b`"
    )
    assert collect_sorted(with_global_row_number(df, ["id"])) == [
        (0, "a", "b", "c", 1),
        (1, "a", "b", "c", 2),
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k = top_k_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(top_k))


@pytest.mark.parametrize("later", [False, True])
def test_adjacent_value_matches_lag_and_lead(spark, later):
    rng = random.Random(5)
    timestamps = [
        datetime(2025, 1, 1) + timedelta(minutes=n)
        for n in rng.sample(range(3_000), 400)
    ]
    events = [
        (rng.choice([1, 1, 2]), timestamp, rng.choice([1, 2, None]))
        for timestamp in timestamps
    ]
    df = create_df(spark, "key int, at timestamp_ntz, value int", events)
    expected = df.selectExpr(
        "*",
        f"{'lead' if later else 'lag'}(value) OVER (PARTITION BY key ORDER BY at) AS next_to",
    )
    assert_df_equal(
        with_adjacent_value(df, "key", "at", "value", "next_to", later), expected
    )


def test_connected_components_handles_long_path_and_hub_across_partitions(spark):
    path = random.Random(6).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((1_500, n) for n in range(1_000, 1_300)),
        (2_000, 2_000),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components = connected_components(
            create_df(spark, "a long, b long", edges).repartition(8)
        )
    assert dict(collect_sorted(components)) == dict.fromkeys(
        range(1, 400), 0
    ) | dict.fromkeys([*range(1_001, 1_300), 1_500], 1_000)


def test_connected_components_distinguishes_strings_that_differ_after_nul(spark):
    components = connected_components(
        create_df(spark, "a string, b string", [("a\0x", "b"), ("a\0y", "c")]).coalesce(
            1
        )
    )
    assert collect_sorted(components) == [("b", "a\0x"), ("c", "a\0y")]


@pytest.mark.parametrize("last", [36, 5_000])
def test_label_propagation_picks_nearest_then_smallest_label_at_any_distance(
    spark, last
):
    seed_labels = {0: "b", last: "a"}
    nodes = range(last + 1)
    chain = [
        (node, hub, seed_labels.get(node))
        for node in nodes
        for hub in (-node - 1, -node - 2)
    ]
    memberships = create_df(
        spark, "node int, hub int, label string", [*chain, (9_999, -9_999, None)]
    )
    expected = [
        (node, "b" if node < last / 2 else "a", min(node, last - node))
        for node in nodes
    ]
    assert collect_sorted(propagate_labels(memberships)) == expected


def test_heavily_duplicated_name_forms_one_family_without_pairwise_comparison(spark):
    accounts = spark.range(1_000, 31_000).selectExpr(
        "string(id) AS id",
        "'Velmo #' || id AS company_name",
        "'M' AS market",
        "'Ann' AS account_owner",
        "1L AS acv",
    )
    families = account_families(accounts).drop("company_name", "crm_id").distinct()
    assert collect_sorted(families) == [("Velmo #1000", 30_000, 1, 30_000)]


def test_all_marts_share_one_scan_without_broadcasts(spark, awkward, as_if_large):
    inputs = Inputs(spark, awkward)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    staged = inputs.staged()
    for mart in build_all_marts(
        staged.mapInArrow(count_rows, staged.schema), inputs.accounts(), REPORT_DATE
    ).values():
        assert len(mart.toArrow()) > 0
    assert rows_read.value == staged.count()


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_python_udfs_and_prune_unused_columns(
    spark, data_dir, monkeypatch, name
):
    checkpoint_plans = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpoint_plans.append(plan_of(df)) or checkpoint(df),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = plan_of(
            discover_queries()[name](spark, str(data_dir / "sf0.001"))
        ) + "".join(checkpoint_plans)
    assert "merchant_transactions" in plan
    assert not re.search(
        "Python|Cartesian|NestedLoop|merchant_subcategory|loaded_at", plan
    )
