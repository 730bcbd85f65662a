"""Partition a large market's companies by pivot to limit name replication in the kNN join (after Lu et al., 2012).

Pivots are fitted to a bounded sample of the market and ordered so that similar pivots are adjacent. Each company is
assigned to the Voronoi cell of its nearest pivot, and the ordered cells are split into equally sized grid columns; a
large cell spans several. The sample also gives each name a lower bound on the cosine similarity of its neighbors.
Columns in which no cell can meet that bound are pruned before the shuffle. The sample only affects how much is pruned,
never the result.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, expr, lit, xxhash64

from spendlink.functions.expressions import aliased_columns
from spendlink.matching.vectors import l2_normalize_rows
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

# Size limit for the sampled vectors across all markets. The samples and their pivots are shipped to every task.
SAMPLE_BYTES = 32 * 2**20
_SAMPLES_PER_COLUMN = 512
_MAX_SAMPLE_FRACTION = 0.25
_SAMPLES_PER_PIVOT = 24
_BISECTION_ITERATIONS = 6
_PRODUCTS_PER_BATCH = 2**22


def rounding_margin(vectors: np.ndarray) -> float:
    """Return a tolerance covering ties at six decimals and the worst-case error of two float32 dot products."""
    return 2e-6 + 2 * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)


def cosine_floor(
    cosines: np.ndarray, k: int, min_cosine: float, keep_nearest: bool
) -> np.ndarray:
    """Return a lower bound on the cosine of each name's results, given its cosines to a subset of the companies."""
    # The maxima of k disjoint chunks belong to k different companies, so the k-th best is at least their minimum.
    chunk_starts = np.arange(0, cosines.shape[1], 1 + cosines.shape[1] // (8 * k))
    top_maxima = np.sort(np.maximum.reduceat(cosines, chunk_starts, axis=1))[:, -k:]
    floor = (
        np.maximum(top_maxima[:, 0], min_cosine)
        if len(chunk_starts) >= k
        else np.full(len(top_maxima), min_cosine)
    )
    return np.minimum(floor, top_maxima[:, -1]) if keep_nearest else floor


@dataclass(frozen=True)
class MarketMap:
    """Pivot index for one market: sampled vectors, pivots, and each cell's company count and angular radius."""

    sample: np.ndarray
    pivots: np.ndarray
    sizes: np.ndarray | None = None
    radii: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray) -> "MarketMap":
        """Cluster the unit vectors with bisecting k-means and use the leaf centroids, in traversal order, as pivots."""
        pending = [sample[sample.any(axis=1)]]
        centroids = []
        while pending:
            cluster = pending.pop()
            if len(cluster) > _SAMPLES_PER_PIVOT and 0 < (
                mask := _bisect_cluster(cluster)
            ).sum() < len(cluster):
                pending += [cluster[mask], cluster[~mask]]
            else:
                centroids.append(cluster.sum(axis=0))
        return cls(sample.astype(np.float32), l2_normalize_rows(np.array(centroids)))

    def nearest_cells(self, companies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each company's cell and its cosine to that cell's pivot."""
        cosines = companies @ self.pivots.T
        return cosines.argmax(axis=1), cosines.max(axis=1)

    def with_cells(
        self, cells: np.ndarray, sizes: np.ndarray, min_cosines: np.ndarray
    ) -> "MarketMap":
        all_sizes = np.zeros(len(self.pivots), np.int64)
        radii = np.zeros(len(self.pivots))
        all_sizes[cells], radii[cells] = sizes, np.arccos(
            np.clip(min_cosines - rounding_margin(self.pivots), -1, 1)
        )
        return replace(self, sizes=all_sizes, radii=radii)

    def own_columns(
        self, cells: np.ndarray, salts: np.ndarray, columns: int
    ) -> np.ndarray:
        """Return each company's grid column, using its salt to pick a position within its cell."""
        positions = self.sizes.cumsum()[cells] - 1 - salts % self.sizes[cells]
        return positions * columns // self.sizes.sum()

    def columns_in_reach(
        self, names: np.ndarray, columns: int, k: int, min_cosine: float
    ) -> np.ndarray:
        """Return a name-by-column mask of the grid columns that may contain a result for each name.

        The angle between a name and a company has two lower bounds: the angle to the company's pivot minus the cell's
        radius, and the angle to the boundary between the company's cell and the name's cell. The second stays useful
        when an outlier has inflated the radius.
        """
        cosines = names @ self.pivots.T
        margin = rounding_margin(names)
        floor = (
            cosine_floor(
                names.astype(np.float32) @ self.sample.T,
                k,
                min_cosine,
                keep_nearest=True,
            )
            - margin
        )
        radius_bound = np.arccos(np.clip(cosines + margin, -1, 1)) - self.radii
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * self.pivots[cosines.argmax(axis=1)] @ self.pivots.T, 0)
        )
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        hyperplane_bound = np.arcsin(
            np.clip((cosine_gaps - margin) / (pivot_distances + margin), 0, 1)
        )
        is_candidate = (
            np.cos(np.maximum(radius_bound, hyperplane_bound)) >= floor[:, None]
        ) & (self.sizes > 0)

        edges = -(-np.arange(columns + 1) * self.sizes.sum() // columns)
        first, last = (
            np.searchsorted(self.sizes.cumsum(), pos, side="right")
            for pos in (edges[:-1], edges[1:] - 1)
        )
        prefix_counts = np.pad(is_candidate.cumsum(axis=1), ((0, 0), (1, 0)))
        return prefix_counts[:, last + 1] > prefix_counts[:, first]


def assign_grid_columns(points: DataFrame, k: int, min_cosine: float) -> DataFrame:
    """Add each point's target grid ``columns``: one for a company, and every candidate column for a name.

    ``points`` must have ``market``, ``name``, ``is_company``, ``embedding``, and the market's grid column count as
    ``company_tiles``. In unsampled markets, companies are hash partitioned and names are replicated to every column.
    """
    points, metrics = checkpoint_with_metrics(
        points, dimensions="coalesce(max(size(embedding)), 1)"
    )
    companies = points.where("is_company")
    market_maps = _fit_market_maps(
        companies, SAMPLE_BYTES // (4 * metrics["dimensions"])
    )

    @arrow_udf("cell long, cosine double")
    def assign_cell(markets: pa.Array, embeddings: pa.Array) -> pa.Array:
        cells = np.zeros(len(markets), np.int64)
        cosines = np.full(len(markets), np.nan)
        for market_map, rows, vectors in _iter_market_batches(
            market_maps, markets, embeddings
        ):
            cells[rows], cosines[rows] = market_map.nearest_cells(vectors)
        return pa.StructArray.from_arrays(
            [cells, pa.array(cosines, from_pandas=True)], ["cell", "cosine"]
        )

    assigned = checkpoint(
        companies.withColumn("place", assign_cell("market", "embedding"))
    )
    by_cell = assigned.select("market", "place.*").dropna().groupBy("market", "cell")
    cell_stats = by_cell.agg(
        *aliased_columns(size="count(*)", least="min(cosine)")
    ).toArrow()
    populated_maps = {
        market: market_maps[market].with_cells(
            *(cell_stats[name].to_numpy()[rows] for name in ("cell", "size", "least"))
        )
        for market, rows in _rows_by_market(cell_stats["market"].combine_chunks())
    }

    @arrow_udf("long")
    def assign_column(
        markets: pa.Array, cell_ids: pa.Array, hashes: pa.Array, column_counts: pa.Array
    ) -> pa.Array:
        cell_ids = cell_ids.to_numpy()
        hashes = hashes.to_numpy()
        column_counts = column_counts.to_numpy()
        columns = hashes % column_counts
        for market, rows in _rows_by_market(markets, populated_maps.__contains__):
            columns[rows] = populated_maps[market].own_columns(
                cell_ids[rows], hashes[rows], column_counts[rows[0]]
            )
        return pa.array(columns)

    @arrow_udf("array<long>")
    def find_columns(
        markets: pa.Array, embeddings: pa.Array, column_counts: pa.Array
    ) -> pa.Array:
        columns = [None] * len(markets)
        for market_map, rows, vectors in _iter_market_batches(
            populated_maps, markets, embeddings
        ):
            for row, mask in zip(
                rows,
                market_map.columns_in_reach(
                    vectors, column_counts[rows[0]].as_py(), k, min_cosine
                ),
            ):
                columns[row] = np.flatnonzero(mask)
        return pa.array(columns, pa.list_(pa.int64()))

    company_columns = array(
        assign_column("market", "place.cell", xxhash64("name", lit(1)), "company_tiles")
    )
    name_columns = coalesce(
        find_columns("market", "embedding", "company_tiles"),
        expr("sequence(0, company_tiles - 1)"),
    )
    names = points.where("NOT is_company").withColumn("columns", name_columns)
    return names.unionByName(
        assigned.withColumn("columns", company_columns).drop("place")
    )


def _fit_market_maps(companies: DataFrame, max_samples: int) -> dict[str, MarketMap]:
    """Fit pivots for markets with multiple grid columns. Only the sample is collected to the driver."""
    fraction_expr = f"least({_SAMPLES_PER_COLUMN} * company_tiles / companies, {_MAX_SAMPLE_FRACTION}D)"
    large_markets = companies.where("company_tiles > 1")
    (requested_samples,) = large_markets.selectExpr(
        f"greatest(sum({fraction_expr}), {max_samples})"
    ).first()
    sampled = large_markets.where(
        f"pmod(xxhash64(name, 2), {2**40}) < {fraction_expr} * {2**40 * max_samples / requested_samples}D"
    )
    sample = sampled.select("market", "embedding").limit(max_samples).toArrow()
    vectors = (
        _to_unit_vectors(sample["embedding"].combine_chunks()) if len(sample) else None
    )
    return {
        market: MarketMap.fit(vectors[rows])
        for market, rows in _rows_by_market(sample["market"].combine_chunks())
    }


def _bisect_cluster(group: np.ndarray) -> np.ndarray:
    """Return a mask that splits the unit vectors into two clusters, using a few iterations of 2-means."""
    centroids = group[[0, (group @ group[0]).argmin()]]
    for _ in range(_BISECTION_ITERATIONS):
        mask = group @ (centroids[0] - centroids[1]) > 0
        centroids = l2_normalize_rows(
            np.array([group[mask].sum(axis=0), group[~mask].sum(axis=0)])
        )
    return mask


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return l2_normalize_rows(
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    )


def _rows_by_market(
    markets: pa.Array, predicate: Callable[[str], bool] = lambda market: True
) -> Iterator[tuple[str, np.ndarray]]:
    encoded = markets.dictionary_encode()
    for index, market in enumerate(encoded.dictionary.to_pylist()):
        if predicate(market):
            yield market, np.flatnonzero(encoded.indices.to_numpy() == index)


def _iter_market_batches(
    market_maps: Mapping[str, MarketMap], markets: pa.Array, embeddings: pa.Array
) -> Iterator[tuple[MarketMap, np.ndarray, np.ndarray]]:
    """Yield the map, row indices and unit vectors of each mapped market, batched to keep matrix products small."""
    for market, rows in _rows_by_market(markets, market_maps.__contains__):
        batch_size = max(_PRODUCTS_PER_BATCH // len(market_maps[market].sample), 1)
        for batch_rows in np.split(rows, range(batch_size, len(rows), batch_size)):
            yield market_maps[market], batch_rows, _to_unit_vectors(
                embeddings.take(batch_rows)
            )
