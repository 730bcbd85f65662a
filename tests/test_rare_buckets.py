"""Tests that the company bucket frequency lookup only runs a binary search for buckets that may be present."""

import numpy as np
import pyarrow as pa

from spendlink.matching import buckets


def test_lookup_skips_binary_search_for_most_rare_buckets(monkeypatch):
    bucket_ids = np.random.default_rng(0).integers(-(2**63), 2**63, (1_000, 50))
    expected = np.zeros_like(bucket_ids)
    expected[:, 7] = np.arange(4, 1_004) ** 2
    lookup_usage = buckets._build_bucket_usage_lookup(
        pa.table({"bucket": bucket_ids[:, 7], "uses": expected[:, 7]})
    )
    search_sizes, searchsorted = [], np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda array, keys: search_sizes.append(keys.size) or searchsorted(array, keys),
    )
    assert np.array_equal(lookup_usage(bucket_ids), expected)
    assert sum(search_sizes) < 0.1 * bucket_ids.size
    assert lookup_usage(bucket_ids[:0, 0]).tolist() == []
