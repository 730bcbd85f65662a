"""Tests that names are assigned to buckets map-side and their entries are pruned before the shuffle."""

from pyspark.sql import DataFrame

from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, profile_names
from tests.helpers import assert_df_equal, broadcast_threshold, plan_of, sides
from tests.test_spelling_match import near_misses


def make_name_entries(spark) -> DataFrame:
    (names, companies), tolerance = sides(
        spark, *near_misses()[:2]
    ), Tolerance.for_score(90)
    name_side, _ = CompanyIndex.build(companies, tolerance).sides(
        profile_names(names, "merchant_name", tolerance)
    )
    return name_side.entries()


def test_bucket_selection_does_not_shuffle(spark):
    assert "Exchange" not in plan_of(make_name_entries(spark))


def test_bucket_selection_is_unchanged_when_frequencies_exceed_broadcast_threshold(
    spark,
):
    expected = make_name_entries(spark).toArrow()
    with broadcast_threshold(spark, 0):
        assert_df_equal(make_name_entries(spark), expected)


def test_entries_matching_no_company_are_pruned_before_join(spark):
    unpruned_count = make_name_entries(spark).filter("name_spare IS NULL").count()
    with broadcast_threshold(spark, 20_000):
        assert (
            0
            < make_name_entries(spark).filter("name_spare IS NULL").count()
            < 0.25 * unpruned_count
        )
