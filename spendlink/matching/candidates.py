"""Find every name pair that can reach a spelling score, by joining names to an index of the companies.

The index depends only on the companies, so it can be persisted and reused across batches of names. Both sides are
joined as integer ids and fingerprints; see ``buckets`` for why no qualifying pair is lost.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.matching import buckets
from spendlink.matching.blocks import PAIR_KEY
from spendlink.matching.buckets import Tolerance
from spendlink.operators.joins import (
    BucketJoinSide,
    Limits,
    Lookup,
    Size,
    bucket_join,
    checkpoint_with_size,
    spread,
)
from spendlink.operators.key_filter import HashPredicate, KeyFilter
from spendlink.session import run_concurrently
from spendlink.sources.checkpoints import checkpoint_with_metrics

# The columns of an index entry other than its bucket. All are numeric.
_ENTRY_COLUMNS = ("id", "size", "low", "high", "spare")
_ENTRY_BYTES = 8 * (2 + len(_ENTRY_COLUMNS))


class SizedTable(NamedTuple):
    """A checkpointed or stored table with its broadcast size."""

    rows: DataFrame
    size: Size


@dataclass(frozen=True)
class CompanyIndex:
    """A blocking index of companies, built for one ``tolerance``.

    Attributes:
        companies: each company's ``company_id`` and original columns.
        frequencies: the number of companies in each frequent ``bucket``.
        entries: the ``buckets`` of each ``id``, in lists that share a fingerprint.
    """

    tolerance: Tolerance
    companies: SizedTable
    frequencies: SizedTable
    entries: SizedTable

    @classmethod
    def build(cls, companies: DataFrame, tolerance: Tolerance) -> "CompanyIndex":
        """Index distinct rows of ``market`` and ``company_name``."""
        profiles, size = profile_names(companies, "company_name", tolerance)
        frequencies = SizedTable(
            *checkpoint_with_size(buckets.find_frequent_buckets(profiles, tolerance))
        )
        entries = _checkpoint_entries(
            buckets.select_buckets(profiles, tolerance, *frequencies)
        )
        company_table = SizedTable(
            profiles.selectExpr("id AS company_id", "own.*"), size
        )
        return cls(tolerance, company_table, frequencies, entries)

    def candidates(self, names: DataFrame) -> DataFrame:
        """Return the ``block_candidates`` for a batch of names, without recomputing company profiles or frequencies."""
        return self.search(
            profile_names(
                names.select("market", "merchant_name"), "merchant_name", self.tolerance
            )
        )

    def search(self, profiles: SizedTable) -> DataFrame:
        """Return the ``candidates`` for names already processed by ``profile_names``."""
        # ``low`` and ``high`` hold the fingerprint. A pair passes if the bits set in one name but not in the other do
        # not exceed their combined ``spare`` budget. A name with a null budget contributes nothing to the check.
        excess_bits = "coalesce(bit_count({0}_low & ~{1}_low) + bit_count({0}_high & ~{1}_high) - {0}_spare, 0)"
        join_condition = f"{excess_bits.format('name', 'company')} + {excess_bits.format('company', 'name')} <= 0"
        if ratio := self.tolerance.length_ratio:
            join_condition += f" AND greatest(name_size, company_size) <= {ratio}L * least(name_size, company_size)"
        id_columns = ["name_id", "company_id"]
        pairs = spread(
            bucket_join(*self.sides(profiles), expr(join_condition)).select(id_columns),
            *id_columns,
        ).distinct()
        name_lookup = profiles.rows.selectExpr(
            "id AS name_id", "own.market AS name_market", "own.merchant_name"
        )
        pairs = Lookup(name_lookup, ["name_id"], profiles.size).join(pairs, "inner")
        pairs = Lookup(self.companies.rows, ["company_id"], self.companies.size).join(
            pairs, "inner"
        )
        extra_columns = [
            column
            for column in self.companies.rows.columns
            if column not in ("company_id", *PAIR_KEY)
        ]
        return pairs.filter("market = name_market").select(*PAIR_KEY, *extra_columns)

    def sides(self, profiles: SizedTable) -> tuple[BucketJoinSide, BucketJoinSide]:
        """Build the merchant name and company sides of the bucket join."""
        broadcast_limit = Limits.of(profiles.rows.sparkSession).broadcast_bytes
        is_large_index = self.entries.size.bytes > broadcast_limit
        # A name has about as many entries as its row has bytes. If these can be broadcast, a filter saves nothing.
        should_filter = (
            is_large_index and profiles.size.bytes * _ENTRY_BYTES > broadcast_limit
        )
        probe_filter = (
            _build_probe_filter(self.entries.rows, broadcast_limit)
            if should_filter
            else None
        )
        # Checkpoint and measure a small batch at each step, so that a large index is only scanned and never shuffled.
        rescan = profiles.size.bytes > broadcast_limit
        bucket_lists = buckets.select_buckets(
            profiles.rows, self.tolerance, *self.frequencies, rescan, probe_filter
        )
        name_entries = (
            _checkpoint_entries(bucket_lists)
            if is_large_index
            else (bucket_lists, None)
        )
        return _build_join_side("name", *name_entries), _build_join_side(
            "company", *self.entries
        )


def block_candidates(
    names: DataFrame, companies: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return distinct candidate pairs of a name and a company in its market, including all within ``tolerance``.

    Each pair also includes the company's remaining columns.
    """
    index, profiles = run_concurrently(
        names.sparkSession,
        lambda: CompanyIndex.build(companies, tolerance),
        lambda: profile_names(
            names.select("market", "merchant_name"), "merchant_name", tolerance
        ),
    )
    return index.search(profiles)


def profile_names(df: DataFrame, column: str, tolerance: Tolerance) -> SizedTable:
    """Checkpoint a profile of each ``merchant_name`` or ``company_name``, with its ``id`` and source row (``own``).

    The id is a hash, so it is stable across runs. A hash collision only adds extra candidates for both names.
    """
    names = df.selectExpr(
        f"xxhash64(market, {column}) AS id",
        "struct(*) AS own",
        "market",
        f"{column} AS name",
    )
    profiles = buckets.build_name_profiles(
        spread(names.filter("name != ''"), "id"), column == "company_name", tolerance
    )
    return SizedTable(*checkpoint_with_size(profiles, ["id", "own"]))


def _checkpoint_entries(bucket_lists: DataFrame) -> SizedTable:
    checkpointed, metrics = checkpoint_with_metrics(
        bucket_lists, entries="coalesce(sum(size(buckets)), 0)"
    )
    return SizedTable(
        checkpointed, Size(_ENTRY_BYTES * metrics["entries"], metrics["entries"])
    )


def _build_probe_filter(entries: DataFrame, max_bytes: int) -> HashPredicate | None:
    """Build a membership filter over the companies' probe buckets.

    Most entries of a name are indexed n-grams, while a company probes only a few. A filter over those few stays
    selective long after one over all company buckets would be saturated.
    """
    probe_entries = entries.filter("spare IS NOT NULL AND NOT by_letters")
    (probe_count,) = probe_entries.selectExpr("coalesce(sum(size(buckets)), 0)").first()
    key_filter = KeyFilter.of(
        probe_entries.selectExpr("explode(buckets) AS bucket"),
        "bucket",
        probe_count,
        max_bytes,
    )
    return key_filter and key_filter.hash_test()


def _build_join_side(
    prefix: str, bucket_lists: DataFrame, size: Size | None
) -> BucketJoinSide:
    columns = "explode(buckets) AS bucket", *(
        f"{column} AS {prefix}_{column}" for column in _ENTRY_COLUMNS
    )
    return BucketJoinSide(bucket_lists, lambda df: df.selectExpr(*columns), size)
