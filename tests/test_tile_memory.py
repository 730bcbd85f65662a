"""Tests that an exact k-NN task uses little memory beyond its tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from spendlink.matching import neighbors
from tests.helpers import collect_sorted


def search_with_peak_memory(
    companies: np.ndarray, names: np.ndarray
) -> tuple[pa.Table, int]:
    """Search a single tile and return the neighbors and the peak memory usage in bytes."""
    vectors = np.concatenate([companies, names]).astype(np.float32)
    tile = {
        "market": ["M"] * len(vectors),
        "name": [f"{n:05d}" for n in range(len(vectors))],
        "is_company": np.arange(len(vectors)) < len(companies),
        "embedding": pa.array(list(vectors)),
    }
    tracemalloc.start()
    try:
        return (
            neighbors._find_nearest_in_tile(pa.table(tile), 10, -1, keep_nearest=True),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_names_are_ranked_in_small_batches_when_all_companies_tie():
    result, peak_bytes = search_with_peak_memory(
        np.ones((8_000, 8)), np.random.default_rng(0).standard_normal((128, 8))
    )
    assert collect_sorted(result, "neighbor_rank", "company_name") == sorted(
        [(n + 1, f"{n:05d}") for n in range(10)] * 128
    )
    assert peak_bytes < 20e6


def test_zero_vectors_return_first_companies_without_full_ranking():
    result, peak_bytes = search_with_peak_memory(
        np.random.default_rng(1).standard_normal((8_000, 8)), np.zeros((128, 8))
    )
    assert collect_sorted(result, "company_name", "cosine") == sorted(
        [(f"{n:05d}", 0) for n in range(10)] * 128
    )
    assert peak_bytes < 8e6


def test_high_dimensional_embeddings_are_not_stored_as_float64():
    vectors = np.random.default_rng(2).standard_normal((30_000, 128), np.float32)
    result, peak_bytes = search_with_peak_memory(vectors[:500], vectors[500:])
    assert len(result) == 10 * 29_500
    assert peak_bytes < 2 * vectors.nbytes
