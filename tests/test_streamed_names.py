"""Tests that an exact k-NN task keeps a tile's companies in memory and streams its merchant names."""

import tracemalloc

import numpy as np
import pyarrow as pa

from spendlink.matching import neighbors
from spendlink.matching.tiles import Tile
from spendlink.matching.vectors import l2_normalize_rows
from tests.helpers import collect_sorted, session_settings
from tests.test_cell_search import key_by_name
from tests.test_vector_match import make_search_inputs


def make_record_batch(
    vectors: np.ndarray, start_index: int, is_company: bool
) -> pa.RecordBatch:
    columns = {
        "market": ["M"] * len(vectors),
        "name": [f"{start_index + n:05d}" for n in range(len(vectors))],
        "is_company": [is_company] * len(vectors),
        "embedding": pa.array(list(vectors)),
    }
    return pa.record_batch(columns)


def test_merchant_vectors_are_never_all_in_memory():
    vectors = np.random.default_rng(0).standard_normal((30_500, 128), np.float32)
    tile = pa.Table.from_batches(
        make_record_batch(vectors[i : i + 500], i, i == 0)
        for i in range(0, len(vectors), 500)
    )
    tracemalloc.start()
    try:
        result = neighbors._find_nearest_in_tile(tile, 1, -1, keep_nearest=True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    nearest = (
        (l2_normalize_rows(vectors[500:]) @ l2_normalize_rows(vectors[:500]).T)
        .round(6)
        .argmax(axis=1)
    )
    expected = [
        (f"{name:05d}", f"{company:05d}") for name, company in enumerate(nearest, 500)
    ]
    assert collect_sorted(result, "merchant_name", "company_name") == expected
    assert peak_bytes < vectors.nbytes / 2


def test_tile_keeps_single_copy_of_unit_vectors():
    vectors = l2_normalize_rows(
        np.random.default_rng(2).standard_normal((5_000, 128))
    ).astype(np.float32)
    batches = [
        make_record_batch(vectors[3_000:], 3_000, True),
        make_record_batch(vectors[:3_000], 0, True),
    ]
    tracemalloc.start()
    try:
        tile = Tile(batches)
        retained_bytes = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert np.array_equal(tile.points, vectors)
    assert retained_bytes < 1.5 * vectors.nbytes


def test_tile_with_only_merchants_or_only_companies_has_no_neighbors():
    for is_company in (True, False):
        tile = pa.table(make_record_batch(np.eye(3, dtype=np.float32), 0, is_company))
        assert (
            len(neighbors._find_nearest_in_tile(tile, 10, -1, keep_nearest=True)) == 0
        )


def test_neighbors_are_independent_of_batch_boundaries(spark):
    merchants, companies = (
        np.random.default_rng(1).integers(-1, 2, (2, 90, 4)).astype(np.float32)
    )
    nearest = np.argsort(
        -(l2_normalize_rows(merchants) @ l2_normalize_rows(companies).T).round(6),
        kind="stable",
    )[:, :10]
    expected = [
        (f"m{m:04d}", rank, f"c{c:04d}")
        for m, top_k in enumerate(nearest)
        for rank, c in enumerate(top_k, 1)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        inputs = make_search_inputs(
            spark, key_by_name("m", merchants), key_by_name("c", companies)
        )
        result = neighbors.knn_join(*inputs, tile_rows=40)
        assert (
            collect_sorted(result, "merchant_name", "neighbor_rank", "company_name")
            == expected
        )
