"""Tests for fill-in-the-middle (FIM): skip list rank lookups, equivalence to string slicing and round trips."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlink.llm.batches import lengths_to_offsets
from spendlink.llm.fill_in_middle import (
    FIM_FORMATS,
    InfillingConfig,
    cut_parts,
    fill_in_middle,
    restored_text,
)
from spendlink.llm.skip_list import SkipList
from tests.helpers import plan_of, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    generate_words,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[^ \t-\r]+[ \t-\r]*|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_split(text: str, unit: str, *draws: int) -> tuple:
    units = re.findall(UNIT_PATTERNS[unit], text)
    low, high = sorted(draw % (len(units) + 1) for draw in draws)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    return len(units), len(prefix), len(middle), prefix, middle, suffix


def reference_example(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[n : n + 8], 16) for n in range(0, 32, 8)]
    n_units, prefix_chars, middle_chars, *parts = reference_split(
        text, config.unit, *draws[:2]
    )
    if (
        not text
        or draws[2] % 100 >= config.percent
        or any(getattr(config, p) in text for p in FIM_FORMATS["psm"])
    ):
        return doc_id, text, n_units, "plain", None, None, text
    fim_format, parts = "spm" if draws[3] % 100 < config.spm_percent else "psm", dict(
        zip("pms", parts)
    )
    output = "".join(
        getattr(config, part) + parts[part[0]] for part in FIM_FORMATS[fim_format]
    )
    return doc_id, output, n_units, fim_format, prefix_chars, middle_chars, text


@pytest.mark.parametrize("units", [0, 1, 2, 9, 50_000])
def test_skip_list_finds_every_rank(units):
    code_points = np.random.default_rng(units).integers(1, 30, units)
    skip_list = SkipList.of(code_points, 3 * code_points + 1)
    offsets = skip_list.find(np.arange(units + 1))
    assert offsets.code_points.tolist() == lengths_to_offsets(code_points).tolist()
    assert offsets.bytes.tolist() == lengths_to_offsets(3 * code_points + 1).tolist()
    assert {
        (level.units.sum(), level.code_points.sum()) for level in skip_list.lanes
    } == {(units + 1, code_points.sum())}
    assert (
        len(skip_list.lanes) < 12
        and sum(len(level.units) for level in skip_list.lanes) < 1.2 * units + 12
    )
    with pytest.raises(IndexError):
        skip_list.find(np.array([units + 1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("a é🙂\n\t́") | st.text(), *[st.integers(0, 2**32 - 1)] * 2),
        min_size=1,
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_cut_parts_matches_reference_split(rows, unit):
    actual = cut_parts(*(pa.array(column) for column in zip(*rows)), unit=unit)
    assert list(zip(*(column.tolist() for column in actual))) == [
        reference_split(t, unit, *draws) for t, *draws in rows
    ]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=7, prefix="<|'p\\|>", middle="«{m}»"),
        InfillingConfig("line", 60, 100),
    ],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(21)
    # These synthetic texts contain sentinels, or fragments that could form one at a split point.
    sentinel_texts = [
        "".join(rng.choices(["<", "P", "S", "M", ">", "<S", "M>", "«{m}»"], k=n % 9))
        for n in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 6,
        *sentinel_texts,
        "🙂\n".join(generate_words(rng, 400_000)),
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "no id"),
        (None, "no id"),
        (3, "a second text"),
        (2**63 - 1, "last"),
    ]
    examples = fill_in_middle(documents(spark, rows), infilling).selectExpr(
        "*", restored_text(infilling)
    )
    assert collect_sorted(examples) == sort_nulls_last(
        reference_example(n, text or "", infilling) for n, text in rows
    )


def test_preserves_extra_columns_without_shuffle(spark):
    extra_columns = ["own", "digest", "first", "prefix", "a.b"]
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text", "'old' AS FORM", "7 AS n"
    )
    examples = fill_in_middle(
        docs.selectExpr("*", *(f"'kept' AS `{name}`" for name in extra_columns))
    )
    assert examples.columns == [
        "doc_id",
        *extra_columns,
        "text",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
    ]
    assert "Exchange" not in plan_of(examples)
    (row,) = collect_sorted(examples)
    assert row == (
        0,
        *["kept"] * 5,
        *reference_example(0, "a�b", InfillingConfig())[1:-1],
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"percent": 101},
        {"prefix": ""},
        {"prefix": "<S>"},
        {"suffix": "##"},
        {"middle": ">x"},
    ],
)
def test_rejects_invalid_or_lossy_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)
