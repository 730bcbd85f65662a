"""Tests that the name profiles materialized for fuzzy matching stay close in size to the raw names."""

from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import profile_names
from spendlink.operators.joins import Size
from tests.helpers import sides
from tests.test_spelling_match import near_misses


def test_materialized_profiles_exclude_buckets(spark):
    names, _ = sides(spark, *near_misses()[:2])
    profiles = profile_names(names, "merchant_name", Tolerance.for_score(90))
    assert Size.of(profiles.rows).bytes < 4 * Size.of(names).bytes
