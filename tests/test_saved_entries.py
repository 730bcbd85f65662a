"""Tests that bucket entries with no possible match are dropped in the task that generates them."""

from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, profile_names
from tests.helpers import assert_df_equal, broadcast_threshold, sides
from tests.test_spelling_match import near_misses


def test_entries_matching_no_company_are_not_materialized(spark):
    (names, companies), tolerance = sides(
        spark, *near_misses()[:2]
    ), Tolerance.for_score(90)
    index = CompanyIndex.build(companies, tolerance)
    profiles = profile_names(names, "merchant_name", tolerance)

    def count_materialized_entries() -> int:
        return (
            index.sides(profiles)[0]
            .rows.filter("spare IS NULL")
            .selectExpr("sum(size(buckets))")
            .first()[0]
        )

    baseline_count = count_materialized_entries()
    expected = index.search(profiles).toArrow()
    with broadcast_threshold(spark, 20_000):
        assert 0 < count_materialized_entries() < 0.25 * baseline_count
        assert_df_equal(index.search(profiles), expected)
