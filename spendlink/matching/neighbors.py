"""Exact and approximate k-nearest-neighbor joins between merchant name and company embeddings, within each market.

Each market is partitioned into tiles with a bounded number of names and companies. A tile is a matrix product that
emits only the top k companies per name, so no task holds a whole market and the cross product is never materialized as
rows. When a market's companies span several grid columns, ``pivots`` co-locates similar ones and routes each name only
to the columns that may contain a neighbor. Within a tile, company clusters are pruned in the same way. The savings from
pruning depend on the vectors; only the approximate search is guaranteed to scale far better than the number of pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from spendlink.functions.expressions import aliased_columns
from spendlink.matching.blocks import NAME_KEY, NAME_FIRST_KEY, PAIR_KEY, union_names
from spendlink.matching.pivots import cosine_floor, rounding_margin, assign_grid_columns
from spendlink.matching.settings import DEFAULT_SETTINGS
from spendlink.matching.tiles import (
    RankedNeighbors,
    Tile,
    iter_slices,
    iter_sorted_groups,
)
from spendlink.matching.vectors import VectorSource, l2_normalize_rows, with_vectors
from spendlink.operators.joins import Lookup, lookup_join, checkpoint_with_size, spread
from spendlink.operators.ordering import top_k_per_group
from spendlink.sources.checkpoints import checkpoint

TILE_ROWS = 32_768
# The approximate search only compares vectors that share a cell, so its tiles need more rows for the same amount of work.
CELL_TILE_ROWS = 2 * TILE_ROWS
_MIN_NAMES_PER_TILE = 1_500
_MAX_BUFFERED_NAMES = 10_000
_NAMES_PER_BATCH = 128
_PAIRS_PER_BATCH = 2**16
_PRODUCTS_PER_BATCH = 2**20
_COMPANIES_PER_SEGMENT = 32
# Sized so that the cosines between one chunk and one batch of names fit in the CPU cache.
_SEGMENTS_PER_CHUNK = 16
_COMPANIES_PER_CLUSTER = 128
_KMEANS_ITERATIONS = 2
# Copying more than this fraction of a tile's companies costs more than searching the rest as well.
_MAX_REPLICATION_RATIO = 0.75
_COMPANIES_PER_CELL = 512
# Each vector is assigned to _PROBES * directions ** _PROBE_GROWTH cells. Tuned by simulation.
_PROBES, _PROBE_GROWTH = 3.0, 0.55
_NEIGHBORS_SCHEMA = "market string, merchant_name string, company_name string, neighbor_rank int, cosine double"

# Finds the neighbors in one tile's record batches. Company rows must come first.
_TileSearch = Callable[[Iterator[pa.RecordBatch]], pa.Table]
# Unit-length centroids, each company's cluster label, and each centroid's minimum cosine to its members.
_Clusters = tuple[np.ndarray, np.ndarray, np.ndarray]


def knn_join(
    names: DataFrame,
    companies: DataFrame,
    vectors: VectorSource | None = None,
    k: int = DEFAULT_SETTINGS.neighbors,
    min_cosine: float = -1.0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each name's exact ``k`` nearest companies, ranked by cosine to six decimals and then by company name.

    Neighbors below ``min_cosine`` are dropped, except each name's nearest. ``names`` and ``companies`` are scanned twice.
    """
    all_names = union_names(names, companies)
    tile_grid, grid_size = checkpoint_with_size(
        _compute_tile_grid(all_names, ["market"], tile_rows)
    )
    points = Lookup(tile_grid, ["market"], grid_size).join(
        with_vectors(all_names, "name", vectors), "inner"
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        return _find_nearest_in_tile(batches, k, min_cosine, keep_nearest=True)

    if tile_grid.where("company_tiles > 1").isEmpty():
        return _search_tiles(points, ["market"], search_tile)
    partial_results = _search_tiles(
        _partition_by_grid_column(points, k, min_cosine),
        ["market", "column"],
        search_tile,
    )
    return _merge(partial_results, k).where(
        f"neighbor_rank = 1 OR cosine >= {min_cosine}D"
    )


def approx_knn_join(
    names: DataFrame,
    companies: DataFrame,
    vectors: VectorSource | None = None,
    k: int = DEFAULT_SETTINGS.neighbors,
    min_cosine: float = 0.5,
    tile_rows: int = CELL_TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` approximate nearest companies per name at or above ``min_cosine``, with their exact cosines.

    Uses locality-sensitive hashing. A cell is a pair of fixed random directions, one from each of two sets, and each
    vector is assigned to the few cells it aligns with best. Two vectors with a cosine of 0.7 share a cell about 98% of
    the time, and recall is higher for closer ones. The sets grow with the market, so that a cell holds about 500
    companies at any scale, and the work per name grows more slowly than the company count to the power of 0.4.

    Each vector is shuffled to its tile once with its list of cells, and grouped by cell there. A market is only shuffled
    by cell if its tile grid would replicate a vector more times than it has cells. Both paths return the same rows.
    """
    all_names = union_names(names, companies)
    directions_expr = (
        f"pow(count(*) * {_PROBES / _COMPANIES_PER_CELL}D, {1 / (2 - _PROBE_GROWTH)}D)"
    )
    sizing_aggs = aliased_columns(
        directions=f"3 + int(ceil({directions_expr}))",
        grid_copies=f"2 * ceil(count(*) / {tile_rows})",
    )
    assign_cells_udf = pandas_udf(_assign_nearest_cells, ArrayType(IntegerType()))
    points = lookup_join(
        with_vectors(all_names, "name", vectors),
        companies.groupBy("market").agg(*sizing_aggs),
        ["market"],
        "inner",
    )
    with_cells = checkpoint(
        spread(points, "name").withColumn(
            "cells", assign_cells_udf("embedding", "directions")
        )
    )
    routed = with_cells.selectExpr(
        "*", "explode(IF(grid_copies > size(cells), cells, array(-1))) AS cell"
    )
    routed = routed.withColumn("cells", expr("IF(cell < 0, cells, array(cell))"))
    block_keys = ["market", "cell"]
    tiled = lookup_join(
        routed,
        _compute_tile_grid(routed, block_keys, tile_rows, names_per_company=1),
        block_keys,
        "inner",
        rescan=True,
    )
    has_all_companies = expr("cell < 0 AND company_tiles = 1")
    final_df, partial_df = (
        _search_tiles(
            tiled.where(condition),
            block_keys,
            lambda batches: _find_nearest_in_cells(batches, k, min_cosine),
            "cells",
        )
        for condition in (has_all_companies, ~has_all_companies)
    )
    return final_df.union(
        _merge(
            partial_df.repartition(*NAME_KEY)
            .groupBy(*PAIR_KEY)
            .agg(*aliased_columns(cosine="max(cosine)")),
            k,
        )
    )


def _compute_tile_grid(
    all_names: DataFrame,
    block_keys: Sequence[str],
    tile_rows: int,
    names_per_company: float = 0.25,
) -> DataFrame:
    """Compute each block's number of name and company tiles. Small company sets are cheap to replicate to many tiles.

    Each tile needs its own copy of the companies, so it is sized for at least as many names, up to half of ``tile_rows``.
    """
    capped_companies = f"least(companies, {tile_rows // 2})"
    target_names = f"greatest(companies * {names_per_company}D, {capped_companies}, {_MIN_NAMES_PER_TILE})"
    return (
        all_names.groupBy(*block_keys)
        .agg(
            *aliased_columns(
                names="count_if(NOT is_company)", companies="count_if(is_company)"
            )
        )
        .where("names > 0 AND companies > 0")
        .select(
            *block_keys,
            "companies",
            *aliased_columns(
                names_per_tile=f"least({target_names}, {tile_rows})",
                name_tiles="ceil(names / names_per_tile)",
                company_tiles=f"ceil(companies / {tile_rows})",
            ),
        )
    )


def _partition_by_grid_column(
    points: DataFrame, k: int, min_cosine: float
) -> DataFrame:
    """Split each market into one block per grid ``column``, with enough tiles for the names routed to it."""
    routed = checkpoint(
        assign_grid_columns(points, k, min_cosine).drop("name_tiles", "company_tiles")
    )
    routed = routed.selectExpr("* EXCEPT (columns)", "explode(columns) AS column")
    tile_grid = routed.where("NOT is_company").groupBy("market", "column")
    tile_grid = tile_grid.agg(
        *aliased_columns(
            name_tiles="ceil(count(*) / max(names_per_tile))", company_tiles="1L"
        )
    )
    return lookup_join(routed, tile_grid, ["market", "column"], "inner", rescan=True)


def _search_tiles(
    points: DataFrame,
    block_keys: Sequence[str],
    search_tile: _TileSearch,
    *extra_columns: str,
) -> DataFrame:
    """Replicate each name across one row of its block's grid and each company across one column, then search each tile."""
    row_start = "pmod(xxhash64(name), name_tiles) * company_tiles"
    row_tiles = f"sequence({row_start}, {row_start} + company_tiles - 1)"
    column_tiles = "sequence(pmod(xxhash64(name), company_tiles), name_tiles * company_tiles - 1, company_tiles)"
    tiles = points.selectExpr(
        *block_keys,
        "name",
        "is_company",
        "embedding",
        *extra_columns,
        f"explode(IF(is_company, {column_tiles}, {row_tiles})) AS tile",
    )
    keys = [*block_keys, "tile"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batches in iter_sorted_groups(batches, keys):
            yield from search_tile(tile_batches).to_batches()

    return (
        spread(tiles, *keys)
        .sortWithinPartitions(*keys, desc("is_company"))
        .mapInArrow(search_partition, _NEIGHBORS_SCHEMA)
    )


def _merge(found: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(
        found, NAME_FIRST_KEY, [desc("cosine"), "company_name"], k, "neighbor_rank"
    )
    return top_k.select(*PAIR_KEY, "neighbor_rank", "cosine")


def _compute_cosines_and_segment_maxima(
    names: np.ndarray, companies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all cosines, indexed by (chunk, offset, segment, name), and the maximum over each segment's ``width`` offsets.

    A chunk's companies are assigned to its segments round-robin. The maxima are then a reduction over a few long rows,
    computed while those rows are still in the CPU cache.
    """
    chunk_size = width * _SEGMENTS_PER_CHUNK
    names_transposed = names.T.copy()
    cosines = np.empty(
        (
            math.ceil(len(companies) / chunk_size),
            width,
            _SEGMENTS_PER_CHUNK,
            len(names),
        ),
        np.float32,
    )
    maxima = np.empty_like(cosines[:, 0])
    cosines[-1] = -np.inf
    for chunk_cosines, chunk_maxima, chunk_slice in zip(
        cosines, maxima, iter_slices(len(companies), chunk_size)
    ):
        chunk = companies[chunk_slice]
        # Several small matrix products are faster than one large one, for which BLAS would first copy both operands.
        shape = (
            (_SEGMENTS_PER_CHUNK, width, -1)
            if len(chunk) == chunk_size
            else (1, len(chunk), -1)
        )
        np.matmul(
            chunk.reshape(shape),
            names_transposed,
            out=chunk_cosines.reshape(chunk_size, -1)[: len(chunk)].reshape(shape),
        )
        chunk_cosines.max(axis=0, out=chunk_maxima)
    return cosines, maxima


def _contenders(
    names: np.ndarray,
    companies: np.ndarray,
    k: int,
    min_cosine: float,
    keep_nearest: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the name and company indices of pairs that float32 cosines cannot rule out, in small batches if many tie.

    One pass finds each name's maximum cosine in every segment of companies. Only the top segments are scanned again.
    """
    width = min(1 + len(companies) // (8 * k), _COMPANIES_PER_SEGMENT)
    cosines, maxima = _compute_cosines_and_segment_maxima(names, companies, width)
    flat_maxima = maxima.reshape(-1, len(names))
    bound_cosines = maxima.max(axis=1) if len(maxima) >= 2 * k else flat_maxima
    thresholds = cosine_floor(
        bound_cosines.T.copy(), k, min_cosine, keep_nearest
    ) - rounding_margin(names)
    is_candidate = (flat_maxima >= thresholds).T
    # A zero vector ties with every company, and ties are broken by company order.
    if len(zero_rows := np.flatnonzero(~names.any(axis=1))):
        is_candidate[zero_rows], first_k = False, np.arange(min(k, len(companies)))
        yield zero_rows.repeat(len(first_k)), np.tile(first_k, len(zero_rows))
    fits_one_batch = width * np.count_nonzero(is_candidate) <= _PAIRS_PER_BATCH
    for batch_slice in iter_slices(
        len(names),
        len(names) if fits_one_batch else 1 + _PAIRS_PER_BATCH // len(companies),
    ):
        rows, chunks, segments = np.unravel_index(
            np.flatnonzero(is_candidate[batch_slice]), (len(names), *maxima.shape[:2])
        )
        rows = rows + batch_slice.start
        hits, offsets = np.divmod(
            np.flatnonzero(
                cosines[chunks, :, segments, rows] >= thresholds[rows, None]
            ),
            width,
        )
        yield rows[hits], (
            chunks[hits] * width + offsets
        ) * _SEGMENTS_PER_CHUNK + segments[hits]


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (points[batch_slice] @ centroids.T).argmax(axis=1)
            for batch_slice in iter_slices(len(points))
        ]
    )


def _fit_kmeans(companies: np.ndarray) -> _Clusters:
    """Cluster the company vectors with a few iterations of spherical k-means."""
    centroids = companies[:: min(_COMPANIES_PER_CLUSTER, len(companies))]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_nearest_centroids(companies, centroids), companies)
        centroids = l2_normalize_rows(sums).astype(np.float32)
    nonempty_clusters, labels = np.unique(
        _assign_nearest_centroids(companies, centroids), return_inverse=True
    )
    centroids = centroids[nonempty_clusters]
    min_member_cosines = np.ones(len(nonempty_clusters), np.float32)
    for batch in iter_slices(len(companies)):
        np.minimum.at(
            min_member_cosines,
            labels[batch],
            np.einsum("ij,ij->i", companies[batch], centroids[labels[batch]]),
        )
    return centroids, labels, min_member_cosines


def _iter_candidate_batches(
    queries: np.ndarray,
    companies: np.ndarray,
    clusters: _Clusters,
    k: int,
    min_cosine: float,
    keep_nearest: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each batch of similar names, with the row indices of their candidate companies.

    ``queries`` holds the name vectors. The angle from a name to any cluster member is at least its angle to the centroid
    minus the cluster radius. Clusters are pruned by comparing that bound with the threshold from the names' nearest
    clusters. Pruning backs off exponentially while it eliminates nothing.
    """
    centroids, labels, min_member_cosines = clusters
    margin = rounding_margin(queries)
    radii = np.arccos(np.clip(min_member_cosines - margin, -1, 1))
    query_labels = _assign_nearest_centroids(queries, centroids)
    unpruned_streak = 0
    for name_rows in np.array_split(
        query_labels.argsort(), math.ceil(len(query_labels) / _NAMES_PER_BATCH)
    ):
        is_nearest = np.bincount(query_labels[name_rows], minlength=len(centroids)) > 0
        should_search = np.ones_like(is_nearest)
        if not is_nearest.all() and unpruned_streak.bit_count() <= 1:
            thresholds = cosine_floor(
                queries[name_rows] @ companies[is_nearest[labels]].T,
                k,
                min_cosine,
                keep_nearest,
            )
            angles = np.arccos(
                np.clip(queries[name_rows] @ centroids.T + margin, -1, 1)
            )
            should_search = is_nearest | (
                np.cos(np.maximum(angles - radii, 0)) >= thresholds[:, None] - margin
            ).any(axis=0)
        unpruned_streak = unpruned_streak + 1 if should_search.all() else 0
        yield name_rows, (
            np.arange(len(companies))
            if unpruned_streak
            else np.flatnonzero(should_search[labels])
        )


def _find_nearest_in_tile(
    rows: pa.Table | Iterable[pa.RecordBatch],
    k: int,
    min_cosine: float,
    keep_nearest: bool,
) -> pa.Table:
    """Return each name's ``k`` nearest companies at or above ``min_cosine``. ``keep_nearest`` always keeps the top one.

    Companies must come first in ``rows``. Only they are held in memory; names are streamed in batches.
    """
    groups = iter_sorted_groups(
        rows.to_batches() if isinstance(rows, pa.Table) else rows, ["is_company"]
    )
    companies = Tile(next(groups))
    search_args = (k, min_cosine, keep_nearest)
    if (name_batches := next(groups, None)) is None:
        return companies.listed([])
    clusters = _fit_kmeans(companies.points)

    def iter_neighbors(tile: Tile) -> Iterator[RankedNeighbors]:
        for name_rows, candidate_rows in _iter_candidate_batches(
            tile.points, companies.points, clusters, *search_args
        ):
            if len(candidate_rows) > _MAX_REPLICATION_RATIO * companies.count:
                candidate_rows = np.arange(companies.count)
            candidate_vectors = (
                companies.points[candidate_rows]
                if len(candidate_rows) < companies.count
                else companies.points
            )
            for name_idx, company_idx in _contenders(
                tile.points[name_rows], candidate_vectors, *search_args
            ):
                yield tile.best(
                    name_rows[name_idx], candidate_rows[company_idx], *search_args
                )

    def search_batch(batch: pa.RecordBatch) -> pa.Table:
        tile = Tile([batch], companies)
        return tile.listed(iter_neighbors(tile))

    sub_batches = (
        batch[batch_slice]
        for batch in name_batches
        for batch_slice in iter_slices(len(batch), _MAX_BUFFERED_NAMES)
    )
    return pa.concat_tables(map(search_batch, sub_batches))


def _iter_cell_batches(tile: Tile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of name row indices for each cell, with the row indices of that cell's companies."""
    cells = pc.list_flatten(tile.rows["cells"])
    num_rows = len(tile.points)
    cell_row_keys = cells.to_numpy() * np.int64(num_rows)
    cell_row_keys += np.arange(num_rows, dtype=np.int32).repeat(
        pc.list_value_length(tile.rows["cells"])
    )
    cell_row_keys.sort()
    boundaries = pc.unique(cells).to_numpy()[:, None] * np.int64(num_rows) + [
        0,
        tile.count,
        num_rows,
    ]
    for start, names_start, end in np.searchsorted(cell_row_keys, boundaries).tolist():
        if start < names_start:
            company_rows = cell_row_keys[start:names_start] % num_rows
            name_rows = cell_row_keys[names_start:end] % num_rows
            for batch_slice in iter_slices(
                len(name_rows), 1 + _PRODUCTS_PER_BATCH // len(company_rows)
            ):
                yield name_rows[batch_slice], company_rows


def _find_nearest_in_cells(
    batches: Iterable[pa.RecordBatch], k: int, min_cosine: float
) -> pa.Table:
    """Return each name's ``k`` nearest companies at or above ``min_cosine``, among those sharing one of its ``cells``.

    Pairs that float32 cosines cannot rule out are buffered, and compacted to each name's top ``k`` when the buffer fills.
    """
    tile = Tile(batches)
    pair_buffer = [np.empty(0, int)]
    num_new_pairs = 0
    rows = tile.rows
    margin = rounding_margin(tile.points)
    thresholds = np.full(len(rows), min_cosine, np.float32)

    def flush_top_k() -> Iterator[RankedNeighbors]:
        pairs = np.concatenate(pair_buffer)
        del pair_buffer[1:]
        pairs.sort()
        name_boundaries = (
            pairs[_PAIRS_PER_BATCH::_PAIRS_PER_BATCH] // len(rows) * len(rows)
        )
        for batch in np.split(pairs, np.searchsorted(pairs, name_boundaries)):
            yield tile.best(
                *np.divmod(batch[np.diff(batch, prepend=-1) > 0], len(rows)),
                k,
                min_cosine,
                False,
            )

    for name_rows, company_rows in _iter_cell_batches(tile):
        cosines = tile.points[name_rows] @ tile.points[company_rows].T
        is_candidate = cosines >= thresholds[name_rows, None] - margin
        if np.count_nonzero(is_candidate) > 2 * k * len(name_rows):
            is_candidate &= (
                cosines
                >= cosine_floor(cosines, k, min_cosine, keep_nearest=False)[:, None]
                - margin
            )
        name_idx, company_idx = np.divmod(
            np.flatnonzero(is_candidate), len(company_rows)
        )
        pair_buffer.append(name_rows[name_idx] * len(rows) + company_rows[company_idx])
        num_new_pairs += len(name_idx)
        if num_new_pairs > k * len(rows):
            for name_idx, company_idx, ranks, exact_cosines in flush_top_k():
                thresholds[name_idx[ranks == k]] = exact_cosines[ranks == k]
                pair_buffer.append(name_idx * len(rows) + company_idx)
            num_new_pairs = 0
    return tile.listed(flush_top_k())


def _assign_nearest_cells(
    embeddings: pd.Series, direction_counts: pd.Series
) -> pd.Series:
    assignments = np.empty(len(embeddings), object)
    for num_directions in set(direction_counts.tolist()):
        rows = np.flatnonzero(direction_counts == num_directions)
        points = np.stack(embeddings.iloc[rows].tolist())
        samples = np.random.default_rng(0).standard_normal(
            (2, num_directions, points.shape[1])
        )
        direction_sets = [
            l2_normalize_rows(sample - sample.mean(axis=0)).astype(np.float32)
            for sample in samples
        ]
        num_probes = math.ceil(_PROBES * num_directions**_PROBE_GROWTH)
        # A cell made of the i-th ranked direction of one set and the j-th of the other ranks no better than i * j.
        ranks = np.arange(1, min(num_directions, num_probes) + 1)
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= num_probes)
        for batch in np.array_split(
            np.arange(len(rows)), 1 + len(rows) // _NAMES_PER_BATCH
        ):
            cells, scores = 0, 0
            for directions, direction_ranks in zip(direction_sets, rank_pairs):
                projections = points[batch] @ directions.T
                top_idx = np.argsort(-projections, axis=1)[:, direction_ranks]
                cells = cells * num_directions + top_idx
                scores = scores + np.take_along_axis(projections, top_idx, axis=1)
            nearest_cells = np.take_along_axis(
                cells, np.argsort(-scores, axis=1)[:, :num_probes], axis=1
            )
            assignments[rows[batch]] = pd.Series(list(nearest_cells), dtype=object)
    return pd.Series(assignments)
