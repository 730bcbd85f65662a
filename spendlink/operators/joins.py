"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows.

All explicit broadcasts of unbounded data happen here, after a size check.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.operators.key_filter import KeyFilter
from spendlink.session import is_local_mode
from spendlink.sources.checkpoints import checkpoint_with_metrics

# A key that is not among the four largest per task holds less than a quarter of an average task's rows.
_HOT_KEYS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 10_000


@dataclass(frozen=True)
class Limits:
    """Size limits. Each can be set per session as ``spendlink.<name>``."""

    broadcast_bytes: int = 32 * 2**20
    hot_key_rows: int = 1_000_000
    pairs_per_task: int = 20_000_000
    partition_bytes: int = 8 * 2**20
    unscreened_companies: int = 32_768

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        values = {
            f.name: int(spark.conf.get(f"spendlink.{f.name}", str(f.default)))
            for f in fields(cls)
        }
        if _get_auto_broadcast_threshold(spark) < 0:
            values["broadcast_bytes"] = -1
        return cls(**values)

    @property
    def sample_fraction(self) -> float:
        """The sampling fraction needed to detect hot keys. Sampling affects only the plan; results use every row."""
        return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / self.hot_key_rows)


def _get_auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a plain scan, this is the size of its files."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    """Return SQL for the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"12L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_bytes_expr(f"{value}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item = f"item{len(value)}"
        return f"coalesce(aggregate({value}, 24L, (n, {item}) -> n + {_value_bytes_expr(item, data_type.elementType)}), 8L)"
    return "8L"


def _total_bytes_expr(frame: DataFrame) -> str:
    row_bytes = " + ".join(
        [
            "8L",
            *(
                _value_bytes_expr(quoted(field.name), field.dataType)
                for field in frame.schema
            ),
        ]
    )
    return f"coalesce(sum({row_bytes}), 0)"


class Size(NamedTuple):
    """The measured in-memory size and row count of a table."""

    bytes: int
    rows: int

    @classmethod
    def of(cls, frame: DataFrame) -> "Size":
        return cls(*frame.selectExpr(_total_bytes_expr(frame), "count(*)").first())


def checkpoint_with_size(
    frame: DataFrame, columns: Sequence[str] = ()
) -> tuple[DataFrame, Size]:
    """Checkpoint a DataFrame and measure its size in the same pass, counting only ``columns`` if given."""
    measured = frame.select(*columns) if columns else frame
    checkpointed, metrics = checkpoint_with_metrics(
        frame, bytes=_total_bytes_expr(measured), rows="count(*)"
    )
    return checkpointed, Size(**metrics)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by ``keys`` if given, before work that is expensive relative to its input size."""
    return frame.repartition(
        get_target_parallelism(frame.sparkSession),
        *(keys or [expr(_row_hash_expr(frame))]),
    )


def _row_hash_expr(frame: DataFrame) -> str:
    return f"xxhash64({', '.join(map(quoted, frame.columns))})"


def _key_hash_expr(keys: Sequence[str], rows: DataFrame, other: DataFrame) -> str:
    """Return SQL for a join key hash that is consistent on both sides, even if one side has a narrower type."""
    key_exprs = list(map(quoted, keys))
    left_keys = rows.select(key_exprs)
    right_keys = other.select(key_exprs)
    if left_keys.dtypes != right_keys.dtypes:
        key_exprs = [
            f"CAST({key} AS {dtype})"
            for key, (_, dtype) in zip(key_exprs, left_keys.union(right_keys).dtypes)
        ]
    return f"xxhash64({', '.join(key_exprs)})"


class Lookup:
    """A lookup table with at most one row per join key, measured once and reusable across joins.

    A small table is broadcast. Otherwise, rows with hot keys are joined to a broadcast of just the matching table
    rows, and only the remaining rows are shuffled.

    The table is checkpointed and measured, unless it is already materialized and its ``size`` is given. Spark's size
    estimate ignores rows added by ``explode``. If the plan has no such expansion, pass ``trust_estimate`` to use that
    estimate to identify a small table.

    Pass ``hashed`` when the input is much larger than the table. This uses a shuffled hash join to avoid sorting, with
    the table split into partitions sized to fit within the broadcast limit.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        size: Size | None = None,
        trust_estimate: bool = False,
        hashed: bool = False,
    ):
        spark = table.sparkSession
        self._keys, self._hashed_parts = list(keys), None
        self._limits = limits = Limits.of(spark)
        max_estimated_bytes = min(
            _get_auto_broadcast_threshold(spark), limits.broadcast_bytes
        )
        self._small = (
            trust_estimate and estimate_size_bytes(table) <= max_estimated_bytes
        )
        if not self._small:
            table, size = (table, size) if size else checkpoint_with_size(table)
            self._small = size.bytes <= limits.broadcast_bytes
            self._key_count = size.rows
            if hashed and limits.partition_bytes <= limits.broadcast_bytes:
                self._hashed_parts = max(
                    get_target_parallelism(spark),
                    1 + size.bytes // limits.partition_bytes,
                )
        self._table = table

    def join(
        self,
        rows: DataFrame,
        how: str = "left",
        rescan: bool = False,
        sparse: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table.

        Isolating hot keys scans ``rows`` more than once, so in that case they are checkpointed first. If they turn out
        to be small, the table is filtered by a broadcast semi join instead of being shuffled. Pass ``rescan`` when the
        rows come straight from storage and are cheaper to reread. Pass ``sparse`` when they are wide and mostly
        unmatched: a ``KeyFilter`` then keeps most unmatched rows out of the shuffle.
        """
        if self._small:
            return rows.join(broadcast(self._table), self._keys, how)
        if not rescan:
            rows, size = checkpoint_with_size(rows, list(map(quoted, self._keys)))
            if (
                size.bytes <= self._limits.broadcast_bytes
                and size.rows < self._key_count
            ):
                pruned_table = self._table.join(
                    broadcast(rows.select(*map(quoted, self._keys))), self._keys, "semi"
                )
                return Lookup(pruned_table, self._keys).join(
                    rows, how, rescan=True, sparse=sparse
                )
        key_hash = _key_hash_expr(self._keys, rows, self._table)
        bloom_filter = sparse and KeyFilter.of(
            self._table, key_hash, self._key_count, self._limits.broadcast_bytes
        )
        if not bloom_filter:
            return self._shuffled(rows, how, key_hash)
        joined = self._shuffled(bloom_filter.passed(rows), how, key_hash)
        if how in ("inner", "semi"):
            return joined
        return joined.unionByName(
            bloom_filter.rejected(rows).join(self._table.limit(0), self._keys, how)
        )

    def _shuffled(self, rows: DataFrame, how: str, key_hash: str) -> DataFrame:
        table, keys = self._table, self._keys
        is_hot = build_hot_key_predicate(rows, key_hash)
        if not is_hot:
            return self._by_partition(rows, how)
        hot_joined = rows.filter(is_hot).join(
            broadcast(table.filter(is_hot)), keys, how
        )
        return self._by_partition(rows.filter(f"NOT {is_hot}"), how).unionByName(
            hot_joined
        )

    def _by_partition(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._hashed_parts:
            return rows.join(self._table.hint("merge"), self._keys, how)
        # An explicit partition count stops Spark from coalescing partitions beyond the size limit.
        rows, table = (
            side.repartition(self._hashed_parts, *map(quoted, self._keys))
            for side in (rows, self._table)
        )
        return rows.join(table.hint("shuffle_hash"), self._keys, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rescan: bool = False,
    trust_estimate: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a single-use ``Lookup``."""
    return Lookup(table, keys, trust_estimate=trust_estimate).join(rows, how, rescan)


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a lookup join on wide, materialized, mostly unmatched rows, using a Bloom filter to reduce the shuffle."""
    return Lookup(table, keys).join(rows, how, rescan=True, sparse=True)


def build_hot_key_predicate(rows: DataFrame, key_hash: str) -> str | None:
    """Return a SQL predicate matching keys frequent enough to skew a task, or None if sampling finds none."""
    limits = Limits.of(rows.sparkSession)
    sample = rows.selectExpr(f"{key_hash} AS value").sample(
        limits.sample_fraction, seed=0
    )
    counts = (
        sample.groupBy("value")
        .count()
        .filter(f"count >= {limits.hot_key_rows * limits.sample_fraction}")
    )
    hot_keys = counts.orderBy(desc("count")).take(
        _HOT_KEYS_PER_TASK * get_target_parallelism(rows.sparkSession)
    )
    return (
        f"{key_hash} IN ({', '.join(f'{row.value}L' for row in hot_keys)})"
        if hot_keys
        else None
    )


def with_group_size(rows: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the row count per non-null ``key`` to materialized ``rows``, using a single shuffle.

    Rows with hot keys are not shuffled: their counts are aggregated separately and added with a broadcast join.
    """
    is_hot = build_hot_key_predicate(rows, f"xxhash64({quoted(key)})")
    group_size = expr(f"count(*) OVER (PARTITION BY {quoted(key)})")
    if not is_hot:
        return rows.withColumn(output_column, group_size)
    hot_rows = rows.filter(is_hot)
    hot_joined = hot_rows.join(
        broadcast(hot_rows.groupBy(key).agg(count("*").alias(output_column))), key
    )
    return (
        rows.filter(f"NOT {is_hot}")
        .withColumn(output_column, group_size)
        .unionByName(hot_joined)
    )


@dataclass(frozen=True)
class BucketJoinSide:
    """One side of a ``bucket_join``: materialized ``rows`` and a transform expanding them into hashed ``bucket`` rows.

    ``size`` is the size of the expanded rows, if known.
    """

    rows: DataFrame
    unfold: Callable[[DataFrame], DataFrame]
    size: Size | None = None

    def entries(self) -> DataFrame:
        return self.unfold(self.rows)

    def estimated_sizes(self, fraction: float, output_column: str) -> DataFrame:
        sample = self.unfold(self.rows.sample(fraction, seed=0))
        return sample.groupBy("bucket").agg(
            *aliased_columns(**{output_column: f"count(*) / {fraction}D"})
        )


def bucket_join(
    left_side: BucketJoinSide, right_side: BucketJoinSide, condition: Column
) -> DataFrame:
    """Inner join the two sides on ``bucket`` and ``condition``. They must not share any other column name.

    The condition is evaluated inside the join, so non-matching pairs are never emitted. The right side is broadcast if
    it is small, or else the left side if it is known to be small, which preserves the other side's partitioning.
    Otherwise, a ``KeyFilter`` built from the smaller side prunes the other side's unmatched entries before the shuffle,
    and each skewed bucket is salted on both sides to distribute it across tasks.
    """
    left = left_side.entries()
    right = right_side.entries()
    spark = left.sparkSession
    limits = Limits.of(spark)
    right_bytes, right_count = right_side.size or Size.of(right)
    if right_bytes <= limits.broadcast_bytes:
        return left.join(broadcast(right), "bucket").filter(condition).drop("bucket")
    if left_side.size and left_side.size.bytes <= limits.broadcast_bytes:
        return broadcast(left).join(right, "bucket").filter(condition).drop("bucket")

    key_hash = _key_hash_expr(["bucket"], left, right)
    if left_side.size and left_side.size.rows < right_count:
        if bloom_filter := KeyFilter.of(
            left, key_hash, left_side.size.rows, limits.broadcast_bytes
        ):
            right = bloom_filter.passed(right)
    elif bloom_filter := KeyFilter.of(
        right, key_hash, right_count, limits.broadcast_bytes
    ):
        left = bloom_filter.passed(left)
    salt_grids, skew_metrics = checkpoint_with_metrics(
        _compute_salt_grids(left_side, right_side, limits), buckets="count(*)"
    )
    keys = ["bucket"]
    if skew_metrics["buckets"]:
        grid_lookup = Lookup(salt_grids, keys)
        left = _salt_and_replicate(left, grid_lookup, "left", "right")
        right = _salt_and_replicate(right, grid_lookup, "right", "left")
        keys += ["left_tile", "right_tile"]
    return left.join(right.hint("merge"), keys).filter(condition).drop(*keys)


def _compute_salt_grids(
    left_side: BucketJoinSide, right_side: BucketJoinSide, limits: Limits
) -> DataFrame:
    """Compute left and right salt counts per skewed bucket that satisfy ``limits`` while minimizing replication."""
    tile_count = f"greatest(lefts * rights / {limits.pairs_per_task}, (lefts + rights) / {limits.hot_key_rows})"
    return (
        left_side.estimated_sizes(limits.sample_fraction, "lefts")
        .join(
            right_side.estimated_sizes(limits.sample_fraction, "rights"),
            "bucket",
            "full",
        )
        .fillna(1)
        .withColumn("tiles", expr(tile_count))
        .filter("tiles > 1")
        .withColumn(
            "left_tiles", expr("int(ceil(least(tiles, sqrt(tiles * lefts / rights))))")
        )
        .selectExpr(
            "bucket", "left_tiles", "int(ceil(tiles / left_tiles)) AS right_tiles"
        )
    )


def _salt_and_replicate(
    frame: DataFrame, grid_lookup: Lookup, side: str, other_side: str
) -> DataFrame:
    """Assign each row a hash-based salt for ``side`` and replicate it for every salt value of ``other_side``."""
    return grid_lookup.join(frame, rescan=True).selectExpr(
        *map(quoted, frame.columns),
        f"int(pmod({_row_hash_expr(frame)}, coalesce({side}_tiles, 1))) AS {side}_tile",
        f"explode(sequence(0, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
    )
