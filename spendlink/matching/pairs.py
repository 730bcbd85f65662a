"""Clean, score and validate tables of names and name pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns, quoted
from spendlink.functions.names import (
    LEGAL_SUFFIXES,
    clean_name,
    word_jaccard,
    distinct_words,
)
from spendlink.functions.spelling import spelling_score
from spendlink.matching.settings import DEFAULT_SETTINGS

# The spelling score of the clean names that validates a pair: alone, given nested word sets, given a common start.
NEAR_IDENTICAL_SCORE = 95
WORD_SUBSET_SCORE = 88
COMMON_PREFIX_SCORE = 90


def normalize_names(
    rows: DataFrame,
    column: str,
    output: str = "clean_name",
    suffixes: Sequence[str] = LEGAL_SUFFIXES,
) -> DataFrame:
    """Add the clean form of a name column; see ``functions.names.clean_name``."""
    return rows.withColumn(output, expr(clean_name(quoted(column), suffixes)))


def with_clean_names(
    pairs: DataFrame, left: str = "merchant_name", right: str = "company_name"
) -> DataFrame:
    """Add ``left_clean`` and ``right_clean``."""
    return pairs.select(
        "*",
        *aliased_columns(
            left_clean=clean_name(quoted(left)), right_clean=clean_name(quoted(right))
        ),
    )


def _with_jaccard(clean_pairs: DataFrame) -> DataFrame:
    sets = clean_pairs.select(
        "*",
        *aliased_columns(
            left_words=distinct_words("left_clean"),
            right_words=distinct_words("right_clean"),
        ),
    )
    return sets.withColumn("jaccard", expr(word_jaccard("left_words", "right_words")))


def score_jaccard(
    pairs: DataFrame, left: str = "merchant_name", right: str = "company_name"
) -> DataFrame:
    """Add ``jaccard``: the words that the two clean names share, over all their words."""
    return _with_jaccard(with_clean_names(pairs, left, right)).selectExpr(
        *map(quoted, pairs.columns), "jaccard"
    )


def score_fuzzy(
    pairs: DataFrame,
    left: str = "merchant_name",
    right: str = "company_name",
    output: str = "score",
) -> DataFrame:
    """Add the spelling score of the names as written; see ``functions.spelling.spelling_score``."""
    return pairs.withColumn(output, spelling_score(left, right))


def _apply_validation_rules(scored: DataFrame, jaccard: float) -> DataFrame:
    fewer_words = "least(size(left_words), size(right_words))"
    rule = f"""
        CASE WHEN {fewer_words} = 0 THEN NULL
             WHEN jaccard >= {float(jaccard)}D THEN 1
             WHEN clean_score >= {NEAR_IDENTICAL_SCORE} THEN 2
             WHEN clean_score >= {WORD_SUBSET_SCORE} AND {fewer_words} >= 2
                  AND size(array_intersect(left_words, right_words)) = {fewer_words} THEN 3
             WHEN clean_score >= {COMMON_PREFIX_SCORE}
                  AND (startswith(left_clean, right_clean) OR startswith(right_clean, left_clean)) THEN 4
        END"""
    kept = [quoted(column) for column in scored.columns if column != "clean_score"]
    ruled = _with_jaccard(scored).selectExpr(
        *kept, "jaccard", "clean_score", f"{rule} AS rule"
    )
    return ruled.selectExpr("*", "rule IS NOT NULL AS is_valid")


def validate_clean_pairs(
    pairs: DataFrame, jaccard: float = DEFAULT_SETTINGS.jaccard_threshold
) -> DataFrame:
    """``validate_pairs`` for pairs that already have ``left_clean`` and ``right_clean``."""
    return _apply_validation_rules(
        score_fuzzy(pairs, "left_clean", "right_clean", "clean_score"), jaccard
    )


def prefilter_pairs(
    pairs: DataFrame, jaccard: float = DEFAULT_SETTINGS.jaccard_threshold
) -> DataFrame:
    """All pairs that ``validate_pairs`` accepts, and few others, found without the cost of a spelling score.

    Clean names whose words neither overlap enough nor are nested, and of which neither starts with the other, must be
    near-identical as written. That leaves room for only a few edits.
    """
    sides = {"left": "merchant_name", "right": "company_name"}
    clean = ", ".join(
        f"{clean_name(column)} AS {side}_clean" for side, column in sides.items()
    )
    sets = ", ".join(
        f"{distinct_words(f'{side}_clean')} AS {side}_words" for side in sides
    )
    # What a generator makes is not computed again for each mention in a filter.
    described = pairs.selectExpr("*", f"inline(array(struct({clean})))")
    described = described.selectExpr("*", f"inline(array(struct({sets})))")
    edits = f"int((length(left_clean) + length(right_clean)) * {1 - (NEAR_IDENTICAL_SCORE - 1e-6) / 100}D)"
    is_possible = f"""{word_jaccard("left_words", "right_words")} >= {float(jaccard)}D
        OR size(array_intersect(left_words, right_words)) = least(size(left_words), size(right_words))
        OR startswith(left_clean, right_clean) OR startswith(right_clean, left_clean)
        OR levenshtein(left_clean, right_clean, {edits}) >= 0"""
    return described.filter(is_possible).select(*map(quoted, pairs.columns))


def validate_pairs(
    pairs: DataFrame,
    left: str = "merchant_name",
    right: str = "company_name",
    jaccard: float = DEFAULT_SETTINGS.jaccard_threshold,
    raw_score: str | None = None,
) -> DataFrame:
    """The safety check behind every link. Adds ``jaccard``, ``clean_score``, ``rule`` and ``is_valid``.

    ``rule`` is the first that the clean names meet: (1) they share enough words, (2) they are spelled almost alike,
    (3) one's two or more words are all in the other, or (4) one starts with the other. The last two also need a good
    spelling score. An empty clean name meets none.

    Name a ``raw_score`` column to get ``score_fuzzy`` as well, from the same trip to Python.
    """
    scores = {raw_score: spelling_score(left, right)} if raw_score else {}
    scores["clean_score"] = spelling_score("left_clean", "right_clean")
    scored = with_clean_names(pairs, left, right).withColumns(scores)
    return _apply_validation_rules(scored, jaccard).drop("left_clean", "right_clean")
