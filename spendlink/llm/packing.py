"""Tokenize documents and pack them into fixed-capacity training sequences, splitting only documents that do not fit.

Spark counts chunks by length, ``packing_plan`` turns that histogram into numbered slots, and a join assigns the n-th
chunk in length order to the n-th slot. Neither chunks nor sequences are ever collected on a single node.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from spendlink.functions.expressions import aliased_columns, quoted, unique_column_name
from spendlink.llm.batches import (
    strings_from_buffer,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    offsets_to_parent_indices,
)
from spendlink.llm.packing_plan import Placement, plan_packing
from spendlink.llm.token_ids import TokenEncoder
from spendlink.operators.joins import lookup_join
from spendlink.operators.ordering import with_global_row_number
from spendlink.sources.checkpoints import checkpoint

_SLICE_BYTES = 2 * 2**20


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, a ``start`` token offset in the document, a ``length``,
    and its token ``ids`` as little-endian unsigned 32-bit integers. Only a document's first chunk can be partial. Null
    or empty text yields just ``eos_token_id``, and duplicate rows yield duplicate chunks. ``tokenizer_path`` is only
    read on the client.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def create_tokenize_fn():
        encoder = TokenEncoder(tokenizer_definition)
        return lambda texts: _split_token_ids(
            *encoder.encode(texts), capacity, eos_token_id
        )

    texts = docs.select("doc_id", "text")
    schema = "piece int, start long, length long, ids binary"
    return map_texts(
        texts,
        cache_per_worker(docs.sparkSession, create_tokenize_fn),
        schema,
        unfolds=True,
        slice_bytes=_SLICE_BYTES,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    large_shares: Sequence[float] = (1 / 3, 1 / 4, 1 / 6),
    groups: int = 64,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, contiguous from 0, using as few sequences as possible.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns pass through.
    One plan is built per fraction in ``large_shares``, rounding chunks above that fraction of the capacity to ``groups``
    sizes, and the plan with the fewest sequences is used. Chunks of equal length are assigned slots in ID order.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    plans = (plan_packing(histogram, capacity, share, groups) for share in large_shares)
    placements = sorted(min(plans, key=lambda plan: plan.sequences).placements)

    columns = dict(
        zip(
            Placement._fields,
            np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T,
        )
    )
    bounds = 1 + lengths_to_offsets(columns["sequences"] * columns["copies"])
    slots = chunks.sparkSession.createDataFrame(
        pa.table(columns | {"first": bounds[:-1], "end": bounds[1:]})
    )

    position_col = unique_column_name(chunks, "position")
    slot_col = unique_column_name(chunks, "slot")
    slots_by_length = slots.groupBy("length").agg(
        collect_list(struct(*slots.columns)).alias(slot_col)
    )
    numbered = with_global_row_number(
        chunks, ["length", "doc_id", "piece"], position_col
    )
    slot_index = f"({position_col} - {slot_col}.first)"
    return (
        lookup_join(numbered, slots_by_length, ["length"], rescan=True)
        .withColumn(
            slot_col,
            expr(
                f"filter({slot_col}, s -> {position_col} >= s.first AND {position_col} < s.end)[0]"
            ),
        )
        .selectExpr(
            *map(quoted, chunks.columns),
            f"{slot_col}.first_sequence + {slot_index} DIV {slot_col}.copies AS sequence_id",
            f"{slot_col}.offset + {slot_index} % {slot_col}.copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its token ``ids``, ``doc_ids`` and chunk ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_token_ids(
    token_ids: np.ndarray, offsets: np.ndarray, capacity: int, eos_token_id: int
) -> list:
    token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    first_lengths = (doc_lengths[doc_indices] - 1) % capacity + 1
    lengths = np.where(chunk_indices == 0, first_lengths, capacity)
    chunk_bytes = strings_from_buffer(
        token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
    ).view(pa.large_binary())
    return [
        doc_indices,
        chunk_indices.astype(np.int32),
        first_lengths + chunk_indices * capacity - lengths,
        lengths,
        chunk_bytes.cast(pa.binary()),
    ]
