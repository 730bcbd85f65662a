"""The approximate kNN join limits vector replication, and its results do not depend on how a market is tiled."""

import numpy as np
import pandas as pd
import pytest

from spendlink.matching import neighbors
from spendlink.matching.vectors import l2_normalize_rows
from tests.helpers import collect_sorted
from tests.test_vector_match import make_search_inputs


def key_by_name(prefix: str, vectors: np.ndarray) -> dict:
    return {f"{prefix}{n:04d}": vector for n, vector in enumerate(vectors)}


def test_vectors_are_not_replicated_per_cell_in_shuffle(spark, monkeypatch):
    merchants, companies = np.random.default_rng(0).standard_normal((2, 600, 16))
    shuffled_dfs = []
    original_spread = neighbors.spread
    monkeypatch.setattr(
        neighbors,
        "spread",
        lambda df, *keys: shuffled_dfs.append(df) or original_spread(df, *keys),
    )
    neighbors.approx_knn_join(
        *make_search_inputs(
            spark, key_by_name("m", merchants), key_by_name("c", companies)
        )
    )
    assert sum(df.count() for df in shuffled_dfs if "tile" in df.columns) == 1_200


@pytest.mark.parametrize(
    "tile_rows", [1_000, 300, 40], ids=["one tile", "grid", "by cell"]
)
def test_returns_nearest_companies_sharing_a_cell_with_merchant(spark, tile_rows):
    # The small number of distinct vectors produces many ties and some zero vectors.
    merchants, companies = (
        np.random.default_rng(1).integers(-1, 2, (2, 600, 5)).astype(np.float32)
    )
    directions = pd.Series([6] * 600)
    merchant_cells, company_cells = (
        [*map(set, neighbors._assign_nearest_cells(pd.Series(list(v)), directions))]
        for v in (merchants, companies)
    )
    expected = []
    for m, cosines in enumerate(
        (l2_normalize_rows(merchants) @ l2_normalize_rows(companies).T).round(6)
    ):
        candidates = [
            c
            for c in np.argsort(-cosines, kind="stable")
            if cosines[c] >= 0.5 and merchant_cells[m] & company_cells[c]
        ]
        expected += [
            (f"m{m:04d}", f"c{c:04d}", rank, cosines[c])
            for rank, c in enumerate(candidates[:10], 1)
        ]
    inputs = make_search_inputs(
        spark, key_by_name("m", merchants), key_by_name("c", companies)
    )
    assert collect_sorted(
        neighbors.approx_knn_join(*inputs, tile_rows=tile_rows).drop("market")
    ) == sorted(expected)
