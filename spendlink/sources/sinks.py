"""Sinks for job results: publish, overwrite, materialize and merge."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from spendlink.operators.joins import Limits, estimate_size_bytes
from spendlink.operators.presentation import union_all
from spendlink.sources.checkpoints import checkpoint_with_metrics
from spendlink.sources.evolution import widen_schema
from spendlink.sources.warehouse import (
    SINGLE_PARTITION_VALUE,
    Snapshot,
    Update,
    View,
    Warehouse,
)

_MAX_PARTITIONS = 2**14


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Stage a table, publish it atomically, and return it. The table is created if it does not exist."""
    with warehouse.update() as update:
        update.replace(name, df)
    return update.preview().read(name)


def ensure_table(
    update: Update,
    name: str,
    base_schema: StructType,
    extra_columns: Mapping[str, DataType],
) -> None:
    """Idempotently create a table with ``base_schema`` and ``extra_columns``, or widen its schema to include them.

    Existing rows are not rewritten, and are read with the wider types. Raises ``LossyChange`` if a column
    cannot be widened losslessly.
    """
    update.declare(
        name,
        widen_schema(
            base_schema,
            StructType([StructField(*column) for column in extra_columns.items()]),
        ),
    )


def overwrite_table(
    update: Update, name: str, df: DataFrame, partition_by: str | None = None
) -> int:
    """Overwrite an existing table, matching columns by name, and return the number of rows written.

    The table keeps its columns and their order, and its partitioning unless ``partition_by`` is given. Columns missing
    from ``df`` become null. Types are widened as needed and never narrowed. Raises ``LossyChange`` if a
    column cannot be widened losslessly.
    """
    table = update.preview().tables[name]
    schema = widen_schema(table.columns, df.schema)
    if unknown_columns := schema.names[len(table.columns) :]:
        raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
    return update.replace(name, df.to(schema), partition_by or table.partition_by)


def materialize(
    model: DataFrame | View,
    name: str,
    mode: Literal["inline", "view", "lasting_view", "table"],
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Inline a model in downstream plans, register it as a temporary view, or publish it to a warehouse.

    A published ``table`` stores the rows. A ``lasting_view`` is a persistent view and requires a ``View`` model. It stores
    only the definition, and reflects its source's current rows and types in any later session or process.
    """
    if mode not in ("inline", "view", "lasting_view", "table"):
        raise ValueError(f"Unknown mode: {mode!r}")
    if isinstance(model, View) != (mode == "lasting_view"):
        raise TypeError(
            "A lasting view is given as a View, and any other model as a DataFrame"
        )
    if mode == "lasting_view":
        with warehouse.update() as update:
            update.define(name, model)
        return warehouse.read(name)
    if mode == "view":
        model.createOrReplaceTempView(name)
    return publish_table(warehouse, name, model) if mode == "table" else model


def merge_into(
    update: Update,
    name: str,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    partition_by: str,
) -> None:
    """Merge rows into a table, reading and rewriting only the affected partitions.

    ``changes_df`` has the table's columns, and ``merge_fn(existing_df, changes_df)`` returns the new contents of the
    affected partitions. The first merge creates the table with ``partition_by``; later merges keep that partitioning.
    """
    snapshot = update.preview()
    if name not in snapshot.tables:
        update.replace(name, merge_fn(changes_df.limit(0), changes_df), partition_by)
        return
    changes_df, affected_partitions = checkpoint_with_affected_partitions(
        snapshot, name, changes_df
    )
    if affected_partitions:
        update.replace_partitions(
            name,
            merge_fn(snapshot.read(name, affected_partitions), changes_df),
            affected_partitions,
        )


def checkpoint_with_affected_partitions(
    snapshot: Snapshot, name: str, changes_df: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Checkpoint ``changes_df`` and return it with the values of the table partitions that it affects."""
    partition_by = snapshot.tables[name].partition_by
    if partition_by is None:
        raise ValueError(
            f"{name} was not created by a merge, so it has no partitions to merge into"
        )
    changes_df, metrics = checkpoint_with_metrics(
        changes_df, touched=f"collect_set(string({partition_by}))"
    )
    return changes_df, set(metrics["touched"])


@dataclass(frozen=True)
class KeyedTable:
    """An aggregate table that is hash-partitioned by key and updated incrementally with each batch.

    Each partition holds about ``spendlink.partition_bytes``, which roughly bounds how much a batch rewrites per key,
    regardless of table size. The table is repartitioned once it has doubled in size since it was last partitioned.

    Attributes:
        name: the table name.
        key: the merge key columns. Rows with the same key are stored in the same partition.
        merge: reduces a union of partial aggregates to the combined aggregate.
    """

    name: str
    key: str
    merge: Callable[[DataFrame], DataFrame]

    def create(self, update: Update, df: DataFrame) -> None:
        """Create or replace the table with the given aggregate."""
        self._write(update, df, partitions=1)
        self._divide_if_grown(update)

    def add(self, update: Update, batch_df: DataFrame) -> None:
        """Merge one batch's partial aggregate into the table, creating the table if needed."""
        if table := update.preview().tables.get(self.name):
            merge_into(
                update,
                self.name,
                batch_df,
                lambda *dfs: self.merge(union_all(dfs)),
                table.partition_by,
            )
            self._divide_if_grown(update)
        else:
            self.create(update, batch_df)

    def _write(self, update: Update, df: DataFrame, partitions: int) -> None:
        partition_expr = f"pmod(xxhash64({self.key}), {partitions})"
        update.replace(
            self.name, df, partition_expr if partitions > 1 else SINGLE_PARTITION_VALUE
        )
        update.notes[f"{self.name}.partitions"] = partitions

    def _divide_if_grown(self, update: Update) -> None:
        """Repartition the table if it needs more than twice its current number of partitions.

        The table size is extrapolated from the partitions just written, to avoid listing the files of the others.
        """
        snapshot = update.preview()
        partition_dirs = snapshot.tables[self.name].folders
        staged_values = [
            value
            for value, paths in partition_dirs.items()
            if paths[-1].startswith(tuple(update.staged))
        ]
        size_bytes = (
            estimate_size_bytes(snapshot.read(self.name, staged_values))
            * len(partition_dirs)
            / max(len(staged_values), 1)
        )
        target_partitions = min(
            math.ceil(size_bytes / Limits.of(snapshot.spark).partition_bytes),
            _MAX_PARTITIONS,
        )
        if target_partitions > 2 * snapshot.notes.get(
            f"{self.name}.partitions", len(partition_dirs)
        ):
            self._write(update, snapshot.read(self.name), target_partitions)
