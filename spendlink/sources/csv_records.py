"""Split large CSV files into records in parallel, allowing for line breaks in quoted fields.

Whether a line break ends a record depends on the parity of all preceding quotes. Each file split computes its final quote
state for both possible initial states, and a prefix scan over these summaries determines its actual initial state. Each
task then assembles lines into records locally. Only records that span a split boundary are shuffled.

As in Spark's parser, quotes only count in a field that starts with one, so ``5" pipe`` does not open a quoted field.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.sources.checkpoints import checkpoint

_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_OPEN_FIELD_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'
)

_SPLIT_SUMMARY_SCHEMA = (
    "file long, split long, from_outside boolean, from_inside boolean"
)
_RECORD_FRAGMENT_SCHEMA = "file long, split long, begins boolean, ends boolean, is_header boolean, record string"

SplitKey = tuple[int, int]


def read_records(text_df: DataFrame) -> DataFrame:
    """Return each non-empty ``record`` and its ``is_header`` flag from a newline-delimited text scan.

    The lines are checkpointed first, because Spark may split the same files differently on the next read.
    """
    lines_df = checkpoint(
        text_df.selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
            "make_valid_utf8(value) AS line",
            f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_OPEN_FIELD_PATTERN}' AS opens""",
            f"""NOT contains(value, '"') OR '"' || value RLIKE r'{_ENDS_IN_OPEN_FIELD_PATTERN}' AS stays_open""",
        )
    )
    splits_in_quotes = _find_splits_starting_in_quotes(
        lines_df.drop("line").mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
    )
    fragments_df = lines_df.mapInArrow(
        partial(_assemble_records, inside=splits_in_quotes), _RECORD_FRAGMENT_SCHEMA
    )
    records_df = fragments_df.filter("begins AND ends").select("is_header", "record")
    if not splits_in_quotes:
        return records_df
    record_expr = (
        r"array_join(sort_array(collect_list(struct(split, record))).record, '\n')"
    )
    cross_split_df = (
        fragments_df.filter("NOT (begins AND ends)")
        .selectExpr(
            "*",
            "count_if(begins) OVER (PARTITION BY file ORDER BY split, begins) AS number",
        )
        .groupBy("file", "number")
        .agg(*aliased_columns(is_header="bool_or(is_header)", record=record_expr))
    )
    return records_df.union(checkpoint(cross_split_df.select(records_df.columns)))


def _find_splits_starting_in_quotes(summaries_df: DataFrame) -> set[SplitKey]:
    """Find the splits that start inside a quoted field, using a prefix scan over the split summaries.

    Collecting is safe: the result has at most one entry per split, and the driver already lists all splits.
    """
    initial_state = "struct(false AS inside, CAST(array() AS array<long>) AS splits)"
    merge_expr = """struct(IF(so_far.inside, own.from_inside, own.from_outside) AS inside,
                     IF(so_far.inside, array_append(so_far.splits, own.split), so_far.splits) AS splits)"""
    sorted_splits = "sort_array(collect_list(struct(split, from_outside, from_inside)))"
    scan_df = summaries_df.groupBy("file").agg(
        *aliased_columns(
            scan=f"aggregate({sorted_splits}, {initial_state}, (so_far, own) -> {merge_expr})"
        )
    )
    file_states = (
        scan_df.select("file", "scan.*").filter("inside OR size(splits) > 0").collect()
    )
    if any(row.inside for row in file_states):
        raise ValueError("A CSV file ends inside a quoted field.")
    return {(row.file, split) for row in file_states for split in row.splits}


def _compute_quote_states(batch: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line. A line preserves, toggles, sets or clears that state."""
    opens, stays_open = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(batch)), -1)
    )
    return (
        np.where(last_reset_index < 0, inside, (opens ^ parity)[last_reset_index])
        ^ parity
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[SplitKey, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = (
            np.flatnonzero(
                np.diff(batch["file"].to_numpy()) | np.diff(batch["split"].to_numpy())
            )
            + 1
        )
        return (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
            if start < end
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py())
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_id, split), split_batches in _group_by_split(batches):
        states = {"from_outside": False, "from_inside": True}
        for batch in split_batches:
            states = {
                column: bool(_compute_quote_states(batch, state)[-1])
                for column, state in states.items()
            }
        yield pa.RecordBatch.from_pylist([{"file": file_id, "split": split} | states])


def _assemble_records(
    batches: Iterator[pa.RecordBatch], inside: Collection[SplitKey]
) -> Iterator[pa.RecordBatch]:
    """Yield the records of each split. The first and last may be fragments of records that span a split boundary."""
    for (file_id, split), split_batches in _group_by_split(batches):
        starts_in_quotes = (file_id, split) in inside
        record_count = 0
        for records, is_terminated in _join_multiline_records(
            split_batches, starts_in_quotes
        ):
            is_first = record_count + np.arange(len(records)) == 0
            record_count += len(records)
            yield pa.record_batch(
                {
                    "file": np.full(len(records), file_id),
                    "split": np.full(len(records), split),
                    "begins": ~(is_first & starts_in_quotes),
                    "ends": np.full(len(records), is_terminated),
                    "is_header": is_first & (split == 0),
                    "record": records,
                }
            )


def _join_multiline_records(
    batches: Iterable[pa.RecordBatch], inside: bool
) -> Iterator[tuple[pa.Array, bool]]:
    pending_lines = pa.array([], pa.string())
    for batch in batches:
        states = _compute_quote_states(batch, inside)
        lines = pa.concat_arrays([pending_lines, batch["line"].cast(pa.string())])
        offsets = np.append(0, len(pending_lines) + 1 + np.flatnonzero(~states))
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        yield records.filter(pc.invert(pc.is_in(records, pa.array(["", "\r"])))), True
        pending_lines = lines[offsets[-1] :]
        inside = states[-1]
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), False
