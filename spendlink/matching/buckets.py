"""Hash-based blocking that finds every name pair able to reach a spelling score, without a per-market cross join.

A pair can score highly in three ways. For each, both names are assigned hash buckets such that a qualifying pair is
guaranteed to share one, and an equi-join on the bucket produces the candidates.

Character similarity
    The names differ by at most ``d`` characters. The alphabet is partitioned into ``d + 2`` groups. An edit affects one
    group, so at least two are unaffected, and both names are equal when projected onto the letters of those two: each
    such projection is a bucket. A skewed bucket, shared by many companies, is split by a second alphabet partition once
    the pairs saved outweigh the entries added. Where words may be reordered, fewer edits are allowed and the letters
    are sorted first. A name that allows more edits than the alphabet has groups probes with the ``d + 1`` rarest of its
    non-overlapping n-grams instead.
Word overlap
    Nearly all words of one name are in the other. It probes with its rarest words, enough that their total length
    exceeds what may be missing (prefix filtering), and the other name is indexed by every word.
Substring containment
    One name occurs inside the other with at most ``e`` edits. One of its ``e + 1`` segments must be intact, so it
    probes with the rarest n-gram of each segment, and the other name is indexed by all its n-grams.

Frequencies are counted over the companies of each market, so a common word or prefix generates no pairs, and a
company's buckets do not depend on the names it is matched against. A fingerprint of a few bytes then discards, inside
the join, most pairs that share a bucket by chance. The rest are scored on their full names.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.functions.spelling import (
    WEAK_PARTIAL_LENGTH_RATIO,
    PARTIAL_WEIGHT,
    REORDERED_WEIGHT,
)
from spendlink.matching.letters import MAX_EDITS, TextVariants
from spendlink.matching.texts import PackedTexts, expand_counts, get_lengths, mix_hashes
from spendlink.operators.joins import Limits, Lookup, Size
from spendlink.operators.key_filter import HashPredicate, KeyFilter
from spendlink.sources.checkpoints import checkpoint

# Scores are compared at six decimals, so a slightly lower one may still count as reaching a threshold.
_SCORE_PRECISION = 1e-6

# Limits on companies per bucket: n-grams up to the first are equally rare, letter buckets up to the second are not split.
_MAX_RARE_FREQUENCY = 3
_MAX_UNSKEWED_FREQUENCY = 4

# N-gram widths for substring matching; a name probes with the widest that fits.
_NGRAM_WIDTHS = (1, 3, 6)

# The kind salts the hash, so the same text maps to a different bucket for each kind.
_IN_ORDER, _REORDERED, _WORD, _RUN, _LONG_RUN = range(5)

_CHARS_PER_BATCH = 2**16
_FILTER_SLOTS_PER_BUCKET = 16
_SELECTED_BUCKETS_SCHEMA = "id long, size int, low long, high long, spare double, by_letters boolean, buckets array<long>"

# Maps each bucket to its frequency (``uses``), or to 0 if ``find_frequent_buckets`` did not return it.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tolerance:
    """Minimum similarities, from 0 to 1, for the three blocking strategies. ``None`` disables a strategy.

    Attributes:
        letters: minimum similarity of the full names as written.
        reordered: minimum similarity of the full names, ignoring word order.
        shared_words: minimum fraction of one name's distinct words, weighted by length, that occur in the other.
        contained: minimum similarity of one name to a substring of the other.
        contained_sorted: whether containment is also checked after sorting the words.
        length_ratio: maximum length ratio of the longer name to the shorter, or ``None`` for no limit.
        pairs_per_entry: number of false-positive pairs accepted to save one entry. Does not affect recall.
    """

    letters: float
    reordered: float | None
    shared_words: float | None
    contained: float | None
    contained_sorted: bool = False
    length_ratio: int | None = WEAK_PARTIAL_LENGTH_RATIO
    pairs_per_entry: int = 2

    @classmethod
    def for_score(cls, threshold: float) -> "Tolerance":
        """Return the tolerance that covers every pair whose spelling score is at least ``threshold``."""
        min_similarity = (threshold - _SCORE_PRECISION) / 100
        reordered = min_similarity / REORDERED_WEIGHT
        contained = min_similarity / PARTIAL_WEIGHT
        if reordered <= PARTIAL_WEIGHT:
            # At this threshold a single shared word is enough, so the number of qualifying pairs itself grows quickly.
            return cls(
                min_similarity,
                reordered,
                0.0,
                contained,
                contained_sorted=True,
                length_ratio=None,
            )
        if reordered > 1:
            return cls(min_similarity, None, None, None)
        return cls(
            min_similarity,
            reordered,
            reordered / (2 - reordered),
            contained if contained <= 1 else None,
        )

    def narrowed(self, letters: float = 0.95) -> "Tolerance":
        """Return a cheaper tolerance that allows about one typo in twenty letters, covering nearly all real links."""
        return replace(self.finely_split(), letters=max(self.letters, letters))

    def finely_split(self) -> "Tolerance":
        """Return a copy that minimizes false-positive candidates, regardless of the number of entries."""
        return replace(self, pairs_per_entry=0)


def build_name_profiles(
    names: DataFrame, is_company: bool, tolerance: Tolerance
) -> DataFrame:
    """Replace each ``market`` and non-empty ``name`` with the columns needed to derive its buckets and fingerprints.

    Those are much larger than the name and cheap to compute, so they are left to the downstream steps that use them.
    ``narrowest`` is the smallest n-gram width by which the name must be indexed.
    """
    width_cases = " ".join(
        f"WHEN {_needs_ngram_width(width, tolerance)} THEN {width}"
        for width in _NGRAM_WIDTHS
    )
    return names.selectExpr(
        *names.drop("market", "name").columns,
        f"{is_company} AS is_company",
        "xxhash64(market) AS seed",
        "make_valid_utf8(name) AS text",
        "length(text) AS size",
        f"CASE {width_cases} END AS narrowest",
    )


def find_frequent_buckets(companies: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each frequent word, n-gram or letter ``bucket`` in the company profiles, with its frequency as ``uses``."""
    bucket_lists = _build_bucket_lists(
        companies,
        tolerance,
        lambda batch: [*batch.letter_buckets(np.zeros_like), batch.offers()],
    )
    max_frequency = f"IF(by_letters, {_MAX_UNSKEWED_FREQUENCY}, {_MAX_RARE_FREQUENCY})"
    entries = bucket_lists.selectExpr(
        "explode(buckets) AS bucket", f"{max_frequency} AS allowed"
    )
    return (
        entries.groupBy("bucket", "allowed")
        .agg(*aliased_columns(uses="count(*)"))
        .where("uses > allowed")
        .drop("allowed")
    )


def select_buckets(
    checkpointed_profiles: DataFrame,
    tolerance: Tolerance,
    common: DataFrame,
    size: Size,
    rescan: bool = True,
    probe_filter: HashPredicate | None = None,
) -> DataFrame:
    """Return lists of the ``buckets`` assigned to each ``id``, with its ``size`` and each list's fingerprint.

    ``common`` is the output of ``find_frequent_buckets``. If its ``size`` allows a broadcast, nothing is shuffled.
    Otherwise each name is first joined to the frequencies it needs; see ``Lookup.join`` for ``rescan``. A name's
    indexed words and n-grams are dropped if they fail ``probe_filter``.
    """
    names, broadcast_lookup = checkpointed_profiles, None
    if size.bytes <= Limits.of(names.sparkSession).broadcast_bytes:
        broadcast_lookup = _build_bucket_usage_lookup(common.toArrow())
    else:
        lookup_keys = _find_possibly_frequent_buckets(names, tolerance, common, size)
        counts = Lookup(common, ["bucket"], size).join(lookup_keys, "inner", rescan)
        names = names.join(
            counts.groupBy("id").agg(
                *aliased_columns(common="collect_list(struct(bucket, uses))")
            ),
            "id",
            "left",
        )

    def select_for_batch(batch: _Batch) -> list[pa.Table]:
        lookup = broadcast_lookup or _build_bucket_usage_lookup(
            pa.Table.from_struct_array(batch.rows["common"].flatten())
        )
        return [
            *batch.letter_buckets(lookup),
            *batch.rarest_sought(lookup),
            batch.offers(probe_filter),
        ]

    return _build_bucket_lists(names, tolerance, select_for_batch)


def _find_possibly_frequent_buckets(
    names: DataFrame, tolerance: Tolerance, common: DataFrame, size: Size
) -> DataFrame:
    """Return the ``id`` and ``bucket`` pairs that need a frequency lookup, except those a key filter shows are rare."""
    key_filter = KeyFilter.of(
        common, "bucket", size.rows, Limits.of(names.sparkSession).broadcast_bytes
    )
    predicate = key_filter and key_filter.hash_test()

    def build_lookup_keys(batch: _Batch) -> list[pa.Table]:
        tables = [*batch.letter_buckets(np.zeros_like), *batch.options()]
        return (
            [_filter_buckets(table, predicate) for table in tables if len(table)]
            if predicate
            else tables
        )

    key_lists = checkpoint(
        _build_bucket_lists(names, tolerance, build_lookup_keys)
        .select("id", "buckets")
        .where("size(buckets) > 0")
    )
    return key_lists.selectExpr("id", "explode(buckets) AS bucket")


def _filter_buckets(table: pa.Table, predicate: HashPredicate) -> pa.Table:
    bucket_lists = table["buckets"].combine_chunks()
    mask = predicate(bucket_lists.values.to_numpy())
    filtered = pa.ListArray.from_arrays(
        np.append(0, mask.cumsum())[bucket_lists.offsets],
        bucket_lists.values.filter(mask),
    )
    return table.drop_columns("buckets").append_column("buckets", filtered)


def _build_bucket_lists(
    names: DataFrame,
    tolerance: Tolerance,
    build_tables: Callable[["_Batch"], list[pa.Table]],
) -> DataFrame:
    """Apply ``build_tables`` to all profiles, in batches bounded by character count."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["size"].to_numpy().cumsum() // _CHARS_PER_BATCH
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield from pa.concat_tables(
                    build_tables(_Batch(batch[start:end], tolerance))
                ).combine_chunks().to_batches()

    return names.drop("own").mapInArrow(process_batches, _SELECTED_BUCKETS_SCHEMA)


def _stretch(similarity: float) -> float:
    """Return the maximum length ratio at this similarity. The excess over 1 is also the allowed edit rate."""
    return (2 - similarity) / similarity


def _needs_ngram_width(width: int, tolerance: Tolerance) -> str:
    """Build a SQL predicate for whether a name must be indexed by n-grams of this width.

    Only short names probe with narrow n-grams, and they score too low against much longer names.
    """
    next_width = next((other for other in _NGRAM_WIDTHS if other > width), None)
    edit_rate = 2 * (1 - (tolerance.contained or 1))
    if (
        not (next_width and tolerance.length_ratio)
        or tolerance.contained_sorted
        or next_width * edit_rate >= 1
    ):
        return "true"
    sizes = range(1, math.ceil(next_width / (1 - next_width * edit_rate)) + 1)
    max_probe_length = max(
        size for size in sizes if size // (int(size * edit_rate) + 1) < next_width
    )
    return f"size <= {max_probe_length * tolerance.length_ratio}"


def _max_edits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    return (sizes * (_stretch(similarity) - 1)).astype(int)


def _distinct_texts(*columns: Iterable[str]) -> list[list[str]]:
    return [[text for text in dict.fromkeys(texts) if text] for texts in zip(*columns)]


def _build_bucket_usage_lookup(common: pa.Table) -> FrequencyLookup:
    """Build a bucket frequency lookup.

    Nearly all buckets are rare, so a bitmap of the frequent buckets' low bits rules out most without a binary search.
    """
    buckets, first_indices = np.unique(common["bucket"].to_numpy(), return_index=True)
    counts = common["uses"].to_numpy()[first_indices]
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    slot_mask = 2 ** (_FILTER_SLOTS_PER_BUCKET * len(buckets)).bit_length() - 1
    is_occupied = np.zeros(slot_mask + 1, bool)
    is_occupied[buckets & slot_mask] = True
    bitmap = np.packbits(is_occupied, bitorder="little")

    def get_frequencies(keys: np.ndarray) -> np.ndarray:
        slots = keys.ravel() & slot_mask
        frequencies = np.zeros(keys.size, np.int64)
        hit_indices = np.flatnonzero(
            bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
        )
        hit_keys = keys.take(hit_indices)
        positions = np.searchsorted(buckets[:-1], hit_keys)
        frequencies[hit_indices] = counts[positions] * (buckets[positions] == hit_keys)
        return frequencies.reshape(keys.shape)

    return get_frequencies if len(buckets) else np.zeros_like


class _BucketRequirements(NamedTuple):
    """For each requirement, its name must probe candidate buckets whose total weight exceeds ``may_miss``."""

    names: np.ndarray
    may_miss: np.ndarray
    spare: np.ndarray
    # These arrays have one element per candidate bucket, ordered by requirement.
    of_want: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray


class _Batch:
    """Builds bucket lists for a batch of profile ``rows``."""

    def __init__(self, rows: pa.RecordBatch, tolerance: Tolerance):
        self.rows, self._tolerance = rows, tolerance
        self._ids, self._sizes, self._seeds, self._is_company, self._narrowest = (
            rows[column].to_numpy(zero_copy_only=False)
            for column in ("id", "size", "seed", "is_company", "narrowest")
        )
        names = rows["text"].to_pylist()
        words = list(map(str.split, names))
        word_sets = list(map(dict.fromkeys, words))
        self._words = PackedTexts(word_sets)
        self._written = PackedTexts(list(zip(names)))
        # Variants: the raw name, plus whitespace-normalized versions with and without duplicate words.
        self._forms = [(_IN_ORDER, tolerance.letters, list(zip(names)))]
        if tolerance.reordered is not None:
            normalized = _distinct_texts(map(" ".join, words), map(" ".join, word_sets))
            self._forms.append((_REORDERED, tolerance.reordered, normalized))
        self._containable = self._written
        if tolerance.contained_sorted:
            sorted_variants = (
                map(" ".join, map(sorted, tokens)) for tokens in (words, word_sets)
            )
            self._containable = PackedTexts(_distinct_texts(names, *sorted_variants))
        self._stretch = _stretch(min(tolerance.letters, tolerance.reordered or 1))
        self._long_width = min(max(int(1 / (self._stretch - 1)), 1), 4)
        # Bitmask of the character bigrams within words. One edit removes at most two bigrams.
        self._pair_bits, (name_indices, bigrams) = np.zeros(
            len(rows), np.int64
        ), self._words.all_runs(2)
        np.bitwise_or.at(
            self._pair_bits,
            name_indices,
            1 << (mix_hashes(bigrams) >> 58).view(np.int64),
        )

    def letter_buckets(self, uses: FrequencyLookup) -> Iterator[pa.Table]:
        """Yield the buckets of the first alphabet partition, splitting skewed ones by the second partition.

        The merchant name's length sets the number of groups, so a company is bucketed for each length it could match.
        """
        for kind, similarity, groups in self._forms:
            texts, max_length_ratio = PackedTexts(groups), _stretch(similarity)
            min_edits, max_edits = (
                _max_edits(
                    np.where(
                        self._is_company[texts.owners], match_lengths, texts.sizes
                    ),
                    similarity,
                )
                for match_lengths in (
                    np.ceil(texts.sizes / max_length_ratio),
                    np.floor(texts.sizes * max_length_ratio),
                )
            )
            variants = TextVariants(
                texts,
                self._buckets(kind, texts.owners, 0),
                min_edits,
                max_edits,
                kind == _IN_ORDER,
            )
            metadata = self._described(
                texts.owners, texts.sizes * (1 - similarity), by_letters=True
            )
            metadata["low"], metadata["high"] = variants.fingerprints()
            yield from (
                _collect_buckets_by_row(metadata, *entries)
                for entries in variants.buckets(uses, self._tolerance.pairs_per_entry)
            )

    def offers(self, probe_filter: HashPredicate | None = None) -> pa.Table:
        """Return the distinct word and n-gram buckets by which each name is indexed."""
        indexed = [
            (name_indices, self._buckets(kind, name_indices, hashes))
            for kind, name_indices, hashes in self._offered()
        ]
        names, buckets = map(np.concatenate, zip(*indexed))
        # Flip the lowest bit when the probing side is a company, so that probes only join to indexed terms.
        entries = pd.DataFrame(
            {"name": names, "bucket": buckets ^ ~self._is_company[names]}
        )
        if probe_filter:
            entries = entries[probe_filter(entries["bucket"].to_numpy())]
        entries = entries.drop_duplicates().sort_values("name", kind="stable")
        metadata = self._described(
            np.arange(len(self.rows)), np.full(len(self.rows), np.nan)
        )
        return _collect_buckets_by_row(
            metadata, entries["name"].to_numpy(), entries["bucket"].to_numpy()
        )

    def options(self) -> Iterator[pa.Table]:
        """Return all candidate buckets from which each name's probes are selected."""
        return (
            _collect_buckets_by_row(
                self._described(req.names, req.spare), req.of_want, req.buckets
            )
            for req in self._wants()
        )

    def rarest_sought(self, uses: FrequencyLookup) -> Iterator[pa.Table]:
        """Select each requirement's probe buckets, rarest first, until their total weight exceeds ``may_miss``."""
        for names, max_missing, spare, req_indices, buckets, weights in self._wants():
            order = np.lexsort(
                (buckets, -weights, uses(buckets), weights == 0, req_indices)
            )
            prefix_sums = weights[order].cumsum() - weights[order]
            is_selected = (
                prefix_sums - prefix_sums[np.searchsorted(req_indices, req_indices)]
                <= max_missing[req_indices]
            )
            probes = buckets[order] ^ self._is_company[names[req_indices]]
            yield _collect_buckets_by_row(
                self._described(names, spare),
                req_indices[is_selected],
                probes[is_selected],
            )

    def _offered(self) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
        if self._tolerance.shared_words is not None:
            yield _WORD, self._words.owners, self._words.hashes()
        if self._tolerance.contained is not None:
            for width in _NGRAM_WIDTHS:
                yield _RUN, *self._containable.all_runs(
                    width, self._narrowest[self._containable.owners] <= width
                )
        is_long = self._is_company & (
            self._sizes * (self._stretch * (self._stretch - 1)) > MAX_EDITS
        )
        yield _LONG_RUN, *self._written.all_runs(self._long_width, is_long)
        yield _LONG_RUN, np.flatnonzero(is_long), 0

    def _wants(self) -> Iterator[_BucketRequirements]:
        if self._tolerance.shared_words is not None:
            yield self._shared_words()
        if self._tolerance.contained is not None:
            yield self._contained_text()
        yield from (self._long_names(*variant) for variant in self._forms)

    def _shared_words(self) -> _BucketRequirements:
        name_indices = self._words.owners
        weights = self._words.sizes + 1
        names = np.arange(len(self.rows))
        max_missing = (np.bincount(name_indices, weights, len(names)) - 1) * (
            1.0 - self._tolerance.shared_words
        )
        return _BucketRequirements(
            names,
            max_missing,
            max_missing,
            name_indices,
            self._buckets(_WORD, name_indices, self._words.hashes()),
            weights,
        )

    def _contained_text(self) -> _BucketRequirements:
        """Split each text that may occur inside another name into segments, and each segment into n-grams."""
        texts = self._containable
        edits = (texts.sizes * (2 * (1 - self._tolerance.contained))).astype(int)
        segment_counts = np.minimum(edits + 1, texts.sizes)
        text_indices, segment_indices = expand_counts(segment_counts)
        names = texts.owners[text_indices]
        segment_lengths = (texts.sizes // segment_counts)[text_indices]
        widths = np.take(
            _NGRAM_WIDTHS,
            np.searchsorted(_NGRAM_WIDTHS, segment_lengths, side="right") - 1,
        )
        req_indices, offsets = expand_counts(segment_lengths - widths + 1)
        ngrams = texts.runs(
            text_indices[req_indices],
            (segment_indices * segment_lengths)[req_indices] + offsets,
            widths[req_indices],
        )
        buckets = self._buckets(_RUN, names[req_indices], ngrams)
        return _BucketRequirements(
            names,
            np.zeros(len(names)),
            2.0 * edits[text_indices],
            req_indices,
            buckets,
            np.ones_like(req_indices),
        )

    def _long_names(
        self, kind: int, similarity: float, groups: list
    ) -> _BucketRequirements:
        """Use n-grams instead of letter groups for long names. If words may be reordered, n-grams stay within words.

        A variant with too few n-grams falls back to the empty n-gram, by which every long company name is indexed.
        """
        ngram_pattern = re.compile(
            f"{'(?s).' if kind == _IN_ORDER else '[^ ]'}{{{self._long_width}}}"
        )
        long_indices = np.flatnonzero(
            ~self._is_company & (_max_edits(self._sizes, similarity) > MAX_EDITS)
        )
        variants = [text for i in long_indices for text in groups[i]]
        names = long_indices.repeat(get_lengths([groups[i] for i in long_indices]))
        edits = _max_edits(get_lengths(variants), similarity)
        ngrams = PackedTexts(
            [
                [*ngram_pattern.findall(text), ""] if budget > MAX_EDITS else []
                for text, budget in zip(variants, edits)
            ]
        )
        buckets = self._buckets(_LONG_RUN, names[ngrams.owners], ngrams.hashes())
        return _BucketRequirements(
            names,
            edits,
            2.0 * edits,
            ngrams.owners,
            buckets,
            np.minimum(ngrams.sizes, 1),
        )

    def _buckets(
        self, kind: int, names: np.ndarray, hashes: np.ndarray | int
    ) -> np.ndarray:
        return mix_hashes(
            mix_hashes(self._seeds.view(np.uint64) + kind)[names] ^ hashes
        ).view(np.int64)

    def _described(
        self, names: np.ndarray, spare: np.ndarray, by_letters: bool = False
    ) -> dict[str, np.ndarray]:
        bigram_bits = self._pair_bits[names]
        metadata = {
            "id": self._ids[names],
            "size": self._sizes[names],
            "low": bigram_bits,
            "high": 0 * bigram_bits,
        }
        return metadata | {
            "spare": spare,
            "by_letters": np.full(len(names), by_letters),
        }


def _collect_buckets_by_row(
    metadata: dict[str, np.ndarray], rows: np.ndarray, buckets: np.ndarray
) -> pa.Table:
    """Group ``buckets`` into lists by the ascending indices in ``rows`` and attach their ``metadata``. NaN becomes null."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    columns = {
        name: pa.array(column[rows[starts]], from_pandas=True)
        for name, column in metadata.items()
    }
    return pa.table(
        columns
        | {"buckets": pa.ListArray.from_arrays(np.append(starts, len(rows)), buckets)}
    )
