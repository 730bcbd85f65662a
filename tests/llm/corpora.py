"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic texts covering empty input, unusual whitespace, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Two words",
    "two  WORDS\n",
    "\n\nthree little words\r\n\r\n",
    "no break space \x1c\x85 and\0nul",
    "ÉCOLE école İstanbul ſtraße é ﬁne",
    "漢字かな交じり文 🙂🙂 \U0010fffd привет",
    "<s> </s> <unk> <0x41> <|endoftext|>. it's a.'s ▁mark▁▁ 1234567 x,y.z",
    "same\nsame\n \n \nsame \nsame",
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with few duplicates."""
    return [
        "".join(rng.choices("aeioustrnlkmpé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(3, "doc_id")


def shingles(words: list[str], width: int) -> set[tuple]:
    return (
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
