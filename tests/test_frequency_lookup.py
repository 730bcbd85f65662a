"""When the frequency table is too large to broadcast, lookups are prefiltered to the buckets it may contain."""

from spendlink.matching import buckets
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex
from spendlink.operators.joins import Lookup
from tests.helpers import broadcast_threshold, sides
from tests.test_spelling_match import near_misses


def test_rare_buckets_are_not_looked_up(spark, monkeypatch):
    counts = []

    class CountingLookup(Lookup):
        def join(self, df, *args, **kwargs):
            joined_df = super().join(df, *args, **kwargs)
            counts.append((df.count(), joined_df.count()))
            return joined_df

    monkeypatch.setattr(buckets, "Lookup", CountingLookup)
    with broadcast_threshold(spark, 20_000):
        CompanyIndex.build(sides(spark, *near_misses()[:2])[1], Tolerance.for_score(90))
    ((lookup_count, hit_count),) = counts
    assert 0 < hit_count <= lookup_count < 2 * hit_count
