"""Tests that exact k-NN search adds little overhead to its matrix products when nothing can be pruned."""

import numpy as np
import pyarrow as pa
import pytest

from spendlink.matching import neighbors
from spendlink.matching.vectors import l2_normalize_rows
from tests.helpers import collect_sorted
from tests.test_streamed_names import make_record_batch


def test_cosine_bound_is_rarely_computed_when_it_prunes_no_clusters(monkeypatch):
    companies, names = np.split(
        l2_normalize_rows(np.random.default_rng(0).standard_normal((10_000, 64))),
        [2_000],
    )
    calls, cosine_floor = [], neighbors.cosine_floor
    monkeypatch.setattr(
        neighbors, "cosine_floor", lambda *args: calls.append(1) or cosine_floor(*args)
    )
    batches = list(
        neighbors._iter_candidate_batches(
            names, companies, neighbors._fit_kmeans(companies), 10, -1, True
        )
    )
    assert sorted(
        np.concatenate([name_indices for name_indices, _ in batches])
    ) == list(range(len(names)))
    assert all(len(candidates) == len(companies) for _, candidates in batches)
    assert len(calls) < len(batches) / 4


@pytest.mark.parametrize("count", [1, 9, 17, 512, 513, 11_001])
@pytest.mark.parametrize(("k", "min_cosine"), [(1, -1), (10, -1), (10, 0.9), (40, 0)])
def test_neighbors_are_exact_for_any_final_block_size(count, k, min_cosine):
    companies, names = np.split(
        np.random.default_rng(1).integers(-2, 3, (count + 150, 6)).astype(np.float32),
        [count],
    )
    names[::50] = 0
    tile = pa.Table.from_batches(
        [make_record_batch(companies, 0, True), make_record_batch(names, 0, False)]
    )
    cosines = (l2_normalize_rows(names) @ l2_normalize_rows(companies).T).round(6)
    expected = [
        (f"{name:05d}", rank, f"{company:05d}")
        for name, nearest in enumerate(np.argsort(-cosines, kind="stable")[:, :k])
        for rank, company in enumerate(nearest, 1)
        if rank == 1 or cosines[name, company] >= min_cosine
    ]
    result = neighbors._find_nearest_in_tile(tile, k, min_cosine, keep_nearest=True)
    assert (
        collect_sorted(result, "merchant_name", "neighbor_rank", "company_name")
        == expected
    )
