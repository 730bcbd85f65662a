"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlink.session import ARROW_BATCH_CONFIG_KEY, DEFAULT_SPARK_CONFIG

_SLICE_BYTES = 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size to the ``build_session`` default unless already set. Call from a job's entry point."""
    spark.conf.set(
        ARROW_BATCH_CONFIG_KEY,
        spark.conf.get(
            ARROW_BATCH_CONFIG_KEY, DEFAULT_SPARK_CONFIG[ARROW_BATCH_CONFIG_KEY]
        ),
    )


def map_texts(
    df: DataFrame,
    mapper_factory: Callable[[], Callable],
    output_ddl: str,
    unfolds: bool = False,
    slice_bytes: int = _SLICE_BYTES,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``text`` column of ``df`` with the derived columns declared in ``output_ddl``.

    ``mapper_factory`` runs once per task and returns a mapper, which takes an array of texts plus one array per column
    in ``inputs`` and returns the new column arrays. With ``unfolds``, the mapper may emit any number of rows per text
    and must first return each row's source index. It never receives null texts or invalid UTF-8. To bound task memory,
    it is called with about ``slice_bytes`` of whole texts at a time.
    """
    passthrough_df = df.drop("text")
    schema = StructType([*passthrough_df.schema, *StructType.fromDDL(output_ddl)])
    passthrough_columns = passthrough_df.columns
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in batches:
            mapper = mapper or mapper_factory()
            for chunk in _slice_batch(batch, slice_bytes):
                passthrough = chunk.select(passthrough_columns)
                results = list(
                    mapper(
                        chunk["text"].fill_null(""), *(chunk[name] for name in inputs)
                    )
                )
                if unfolds:
                    passthrough = passthrough.take(pa.array(results.pop(0), pa.int64()))
                yield pa.record_batch(
                    [*passthrough.columns, *results], schema=arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        map_batches, schema
    )


def cache_per_worker(
    spark: SparkSession, mapper_factory: Callable[[], Callable]
) -> Callable[[], Callable]:
    """Wrap a ``map_texts`` mapper factory so that each Python worker reuses its mapper across tasks."""
    # A worker caches a broadcast value until it runs a task that does not use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create_mapper() -> Callable:
        if not cache.value:
            cache.value.append(mapper_factory())
        return cache.value[0]

    return get_or_create_mapper


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    slice_starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // slice_bytes))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment of a ragged array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged integer array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer, using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(0xBF58476D1CE4E5B9)
        combined ^= combined >> 29
        combined += hashes[shift : shift + num_windows]
    return combined


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a buffer and byte offsets, without copying the bytes."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    )


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data < 9) | (data > 13))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``n`` has the words ``ids[offsets[n] : offsets[n + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ) -> "Words":
        data, text_offsets = to_utf8_buffer(texts)
        in_word = np.concatenate([[False], is_word_byte(data), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        separators_and_words = strings_from_buffer(
            data, np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        )
        encoded = separators_and_words.take(
            np.arange(1, 2 * len(starts), 2)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return segment_sums(np.asarray(vocabulary_values)[self.ids], self.offsets)
