"""In-memory tiles of the names and companies processed by one task of a nearest neighbor search."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VECTORS_PER_BATCH = 2_048

# Name row indices, company row indices, and each pair's rank and cosine.
RankedNeighbors = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def iter_slices(count: int, size: int = _VECTORS_PER_BATCH) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group consecutive rows by their non-null ``keys``, yielding an iterator of batch slices per group."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            for start, end in pairwise(
                [0, *(1 + np.flatnonzero(np.any(changes, axis=0))), len(batch)]
            ):
                yield batch[start:end]

    return (
        group
        for _, group in groupby(
            split_batches(), lambda chunk: [chunk[key][0].as_py() for key in keys]
        )
    )


def _in_order(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    """Sort rows with companies first, then by name, and return the rows and their vectors separately.

    Both are copies: the columns of a batch share one buffer, so a reference to any column would retain all of it.
    """
    rows = pa.Table.from_batches(batches)
    order = pc.sort_indices(
        rows, [("is_company", "descending"), ("name", "ascending")]
    ).to_numpy()
    matrices = [
        chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)
        for chunk in rows["embedding"].chunks
    ]
    vectors = np.empty((len(rows), matrices[0].shape[1]), matrices[0].dtype)
    for matrix, positions in zip(
        matrices, np.split(order.argsort(), np.cumsum([*map(len, matrices)]))
    ):
        vectors[positions] = matrix
    return rows.drop_columns("embedding").take(order), vectors


class Tile:
    """A block of float32 unit vectors, ``points``, whose first ``count`` rows are companies.

    Companies are sorted by name, so breaking ties by row index favors the smaller name. Vectors are cast to float64
    in small batches to avoid a float64 copy of the whole tile. Vectors that are already normalized, as most encoder
    outputs are, are stored only once.

    A tile containing only names is ranked against a separate ``companies`` tile, and company row indices then refer
    to that tile.
    """

    def __init__(
        self, batches: Iterable[pa.RecordBatch], companies: "Tile | None" = None
    ):
        rows, self._stored = _in_order(batches)
        self.rows = rows
        self.count = pc.sum(rows["is_company"]).as_py()
        self._companies = companies
        self._markets, self._texts = (
            rows[column].combine_chunks() for column in ("market", "name")
        )
        norms = np.concatenate(
            [
                np.linalg.norm(self._vectors(chunk), axis=1)
                for chunk in iter_slices(len(rows))
            ]
        )
        self._norms, self.points = np.where(norms > 0, norms, 1), self._stored
        if (
            self._stored.dtype != np.float32
            or np.abs(self._norms - 1).max() > np.finfo(np.float32).eps
        ):
            self.points = np.empty(self._stored.shape, np.float32)
            for chunk in iter_slices(len(rows)):
                self.points[chunk] = self._vectors(chunk) / self._norms[chunk, None]

    def best(
        self,
        names: np.ndarray,
        companies: np.ndarray,
        k: int,
        min_cosine: float,
        keep_nearest: bool,
    ) -> RankedNeighbors:
        """Rank distinct candidate pairs by exact cosine and return each name's top ``k`` that meet ``min_cosine``."""
        dot_products = np.empty(len(names))
        company_tile = self._companies or self
        for chunk in iter_slices(len(names)):
            dot_products[chunk] = np.einsum(
                "ij,ij->i",
                self._vectors(names[chunk]),
                company_tile._vectors(companies[chunk]),
            )
        cosines = (
            dot_products / self._norms[names] / company_tile._norms[companies]
        ).round(6) + 0.0
        order = np.lexsort((companies, -cosines, names))
        names = names[order]
        companies = companies[order]
        cosines = cosines[order]
        ranks = np.arange(1, len(names) + 1) - np.searchsorted(names, names)
        keep = ((ranks == 1) & keep_nearest) | ((ranks <= k) & (cosines >= min_cosine))
        return names[keep], companies[keep], ranks[keep].astype(np.int32), cosines[keep]

    def listed(self, neighbors: Iterable[RankedNeighbors]) -> pa.Table:
        """Convert ranked pairs to an Arrow table, resolving row indices to names."""
        markets = self._markets
        texts = self._texts
        company_texts = (self._companies or self)._texts
        pair_fields = {
            "market": markets.type,
            "merchant_name": texts.type,
            "company_name": texts.type,
        }
        schema = pa.schema(
            pair_fields | {"neighbor_rank": pa.int32(), "cosine": pa.float64()}
        )
        batches = [
            pa.record_batch(
                [
                    markets.take(names),
                    texts.take(names),
                    company_texts.take(companies),
                    ranks,
                    cosines,
                ],
                schema,
            )
            for names, companies, ranks, cosines in neighbors
        ]
        return pa.Table.from_batches(batches, schema)

    def _vectors(self, rows: np.ndarray | slice) -> np.ndarray:
        return self._stored[rows].astype(np.float64)
