"""Find benchmark items inside documents by a size-partitioned MinHash containment search, with built-in functions.

An item is contained in a document that has at least ``threshold`` of its distinct word shingles. Resemblance would
hide a short item in a long document, so only the items are sketched, each by its smallest shingle hashes.

* Items are partitioned by size. A partition's sketches are longer than the number of shingles that its largest item
  may miss, so a document that contains an item is certain to hit its sketch: the search loses nothing.
* The smallest partitions hold the items that are shorter than a shingle, and have narrower shingles of their own.
* A document probes the partitions that it is large enough for, with just the hashes below their largest sketch value.
* Pairs with enough hits are verified on the shingles themselves. Only those that a suspected item has are shuffled,
  so a leak costs the size of its item, however long the document around it is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from spendlink.functions.expressions import aliased_columns
from spendlink.llm.documents import DOCUMENT_KEY, bind_variable, exclude_by_key
from spendlink.operators.joins import (
    BucketJoinSide,
    Lookup,
    bucket_join,
    lookup_join,
    sparse_lookup_join,
)
from spendlink.sources.checkpoints import checkpoint

# The scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han blocks.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
# Naming a to z first only saves time.
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
_WORDS_SQL = f"regexp_extract_all(lower(text), r'{_WORD_PATTERN}', 0)"
# A contained item gets at least this many hits, so one common phrase in a sketch does not make a candidate.
_GUARANTEED_HITS = 3
_MIN_HASH_LITERAL = f"{-(2**63)}L"


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row for each document and each of the ``items`` (``item_id``, ``text``) that it contains.

    A row has the ``doc_id``, the ``item_id``, the ``item_shingles``, the ``shared_shingles`` and their ratio, the
    ``containment``. Words are runs of letters and digits in lower case, so punctuation and layout hide nothing. In the
    ``UNSPACED`` scripts, each character is a word. An item with fewer than ``width`` words is a single shingle, and is
    found wherever these words stand in a row; leave out items that are too short to be telling. A text without words
    matches nothing. Repeated rows of either table are reported once.
    """
    return _verify_containment(docs, items, width, threshold).selectExpr(
        "document.doc_id",
        "item.item_id",
        "item_shingles",
        "shared_shingles",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` in which ``find_benchmark_items`` finds nothing, with all their columns."""
    return exclude_by_key(
        docs, _verify_containment(docs, items, width, threshold).select("document")
    )


def _distinct_shingles(width: int) -> str:
    """SQL for the distinct shingles of ``text``, or null if it has no words."""
    shingles = f"transform(sequence(1, {_shingle_count(width)}), n -> array_join(slice(words, n, {width}), ' '))"
    return bind_variable(
        "words", _WORDS_SQL, f"IF(size(words) > 0, array_distinct({shingles}), NULL)"
    )


def _shingle_count(width: int) -> str:
    return f"greatest(size(words) - {width - 1}, 1)"


def _explode_shingles(
    rows: DataFrame, widths: Sequence[int], values: Callable[[int, str], dict[str, str]]
) -> DataFrame:
    """A row for each shingle of ``words`` at each width, with its ``document`` and ``values(width, its words)``.

    Zipping shifted copies of the words keeps the work in generated code, whereas a lambda would be interpreted. Beyond
    the end of a text the words are null, which leaves a narrower shingle of that text.
    """
    names = [f"word{n}" for n in range(max(widths))]
    shifted = ", ".join(
        f"slice(words, {n + 1}, {_shingle_count(min(widths))})"
        for n in range(len(names))
    )
    zipped = rows.selectExpr(
        *rows.drop("words").columns,
        f"inline(arrays_zip({shifted})) AS ({', '.join(names)})",
    )
    by_width = [values(width, ", ".join(names[:width])) for width in widths]
    if len(widths) == 1:
        return zipped.select("document", *aliased_columns(**by_width[0]))
    stacked = ", ".join(value for own in by_width for value in own.values())
    return zipped.selectExpr(
        "document", f"stack({len(widths)}, {stacked}) AS ({', '.join(by_width[0])})"
    )


def _verify_containment(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    sketches = checkpoint(_build_item_sketches(items, width, threshold))
    bounds = aliased_columns(needed="min(needed)", ceiling="max(array_max(sketch))")
    parts = sketches.groupBy("width", "part").agg(*bounds).collect()
    widths = sorted({part.width for part in parts}) or [width]
    candidates = checkpoint(_find_candidate_pairs(texts, sketches, parts, widths))

    present = _suspect_shingles(texts, sketches, candidates, widths)
    sought = lookup_join(
        candidates,
        sketches.select("item", "needed", "shingles"),
        ["item"],
        "inner",
        rescan=True,
    )
    return (
        sought.select(
            "document",
            "item",
            "needed",
            *aliased_columns(
                item_shingles="size(shingles)", shingle="explode(shingles)"
            ),
        )
        .join(present.hint("merge"), ["document", "shingle"])
        .groupBy("document", "item", "needed", "item_shingles")
        .agg(*aliased_columns(shared_shingles="int(count(*))"))
        .filter("shared_shingles >= needed")
        .withColumn("containment", expr("shared_shingles / item_shingles"))
    )


def _suspect_shingles(
    texts: DataFrame, sketches: DataFrame, candidates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Each candidate ``document`` with every distinct ``shingle`` of it that occurs in some candidate item."""
    suspects = sparse_lookup_join(
        texts, candidates.select("document").distinct(), ["document"], "semi"
    )
    items = sketches.join(
        candidates.select("item").distinct().hint("merge"), "item", "semi"
    )
    wanted = items.selectExpr("explode(shingles) AS shingle").distinct()
    split = suspects.selectExpr("document", f"{_WORDS_SQL} AS words")
    shingles = _explode_shingles(
        split, widths, lambda _, words: {"shingle": f"concat_ws(' ', {words})"}
    )
    return (
        Lookup(wanted, ["shingle"])
        .join(shingles, "semi", rescan=True, sparse=True)
        .distinct()
    )


def _build_item_sketches(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Each item's shingles, their ``width``, how many are ``needed``, its size ``part`` and its bottom-k ``sketch``."""
    identified = items.selectExpr(
        "named_struct('item_id', item_id, 'text_hash', xxhash64(text)) AS item", "text"
    )
    largest = "bigint(ceil(pow(2, part / 2)))"
    length = f"int({largest} - ceil({threshold}BD * {largest})) + {_GUARANTEED_HITS}"
    hashes = "sort_array(transform(shingles, shingle -> xxhash64(split(shingle, ' '))))"
    return (
        identified.distinct()
        .select(
            "item",
            *aliased_columns(
                shingles=_distinct_shingles(width),
                width=f"least(size({_WORDS_SQL}), {width})",
            ),
        )
        .filter("shingles IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                needed=f"int(ceil({threshold}BD * size(shingles)))",
                part="ceil(2 * log2(size(shingles)))",
            ),
        )
        .withColumn("sketch", expr(f"slice({hashes}, 1, {length})"))
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, parts: Sequence[Row], widths: Sequence[int]
) -> DataFrame:
    """The pairs of ``document`` and ``item`` where no more of the sketch is missing than the item may miss in all."""

    def ceiling(width: int) -> str:
        # A ceiling is never null. The optimizer would test that in a filter of its own, which splits the text again.
        own = [
            f"IF(size(words) >= {p.needed}, {p.ceiling}L, {_MIN_HASH_LITERAL})"
            for p in parts
            if p.width == width
        ]
        return f"greatest({', '.join([_MIN_HASH_LITERAL, _MIN_HASH_LITERAL, *own])}) AS ceiling{width}"

    def probes(rows: DataFrame) -> DataFrame:
        split = rows.selectExpr("document", f"{_WORDS_SQL} AS words").selectExpr(
            "*", *map(ceiling, widths)
        )
        hashed = _explode_shingles(
            split,
            widths,
            lambda n, words: {"bucket": f"xxhash64({words})", "top": f"ceiling{n}"},
        )
        return hashed.filter("bucket <= top").drop("top")

    least_hits = "size(sketch) - (size(shingles) - needed) AS least_hits"
    hits = bucket_join(
        BucketJoinSide(texts, probes),
        BucketJoinSide(
            sketches,
            lambda rows: rows.selectExpr(
                "item", least_hits, "posexplode(sketch) AS (rank, bucket)"
            ),
        ),
        lit(True),
    )
    counted = hits.groupBy("document", "item", "least_hits").agg(
        *aliased_columns(hits="size(collect_set(rank))")
    )
    return counted.filter("hits >= least_hits").select("document", "item")
