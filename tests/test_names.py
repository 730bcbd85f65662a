"""Tests for name normalization, similarity scoring and pair validation."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlink.functions.spelling import score_batch
from spendlink.matching.pairs import (
    normalize_names,
    score_fuzzy,
    score_jaccard,
    validate_pairs,
)
from tests import brute_force
from tests.helpers import create_df, collect_sorted

short_texts = st.text("abAé🙂\0  \t", max_size=14)


def get_normalized_names(spark, names, **options) -> dict:
    return dict(
        collect_sorted(
            normalize_names(
                create_df(spark, "name string", [(n,) for n in names]),
                "name",
                **options,
            )
        )
    )


def test_normalization_examples(spark):
    expected = {
        None: "",
        "###": "",
        "Velmo Inc 12345": "velmo",
        "Velmo Inc #12345": "velmo inc",
        "Velmo Inc.": "velmo inc",
        "Velmo Holdings LLC": "velmo holdings",
        "Velmo 410": "velmo 410",
        "VELMO_AIR-gmbh\t": "velmo air",
        "velmo.test": "velmotest",
        "Café\N{NO-BREAK SPACE}Nørd": "café nørd",
        "Cafe\N{COMBINING ACUTE ACCENT}": "cafe",
        " Inc": "inc",
        "-Inc": "",
    }
    assert get_normalized_names(spark, expected) == expected


def test_normalization_matches_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "Ö",
        "İ",
        "Σ",
        "inc",
        "Co",
        "corp",
        "1234",
        "٣٤٥٦",
        "12",
        "½",
        "🙂",
        *" \t\n\x1c\x85\xa0_-#.'",
    ]
    names = {"".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(20_000)}
    assert get_normalized_names(spark, names) == {
        name: brute_force.clean_name(name) for name in names
    }


def test_suffixes_are_configurable(spark):
    names = ["Velmo S.A.", "Velmo SxAx", "Velmo Inc", "Velmo int'l"]
    assert set(
        get_normalized_names(spark, names, suffixes=["s.a.", "int'l"]).values()
    ) == {"velmo", "velmo sxax", "velmo inc"}
    assert get_normalized_names(spark, ["Velmo Inc 1234"], suffixes=[]) == {
        "Velmo Inc 1234": "velmo inc"
    }


@given(short_texts, short_texts)
def test_reference_lcs_implementations_agree(a, b):
    assert brute_force.lcs_length(a, b) == brute_force.lcs_length_dp(a, b)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(short_texts, short_texts), min_size=1, max_size=20))
def test_score_is_symmetric_and_matches_brute_force(pairs):
    left_names, right_names = map(pd.Series, zip(*pairs))
    expected = pytest.approx(
        [brute_force.spelling_score(*pair) for pair in pairs], abs=1e-9
    )
    assert score_batch(left_names, right_names).tolist() == expected
    assert score_batch(right_names, left_names).tolist() == expected


def test_score_does_not_truncate_long_strings():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefgh ", k=length))
        for length in (3, 40, 63, 64, 65, 126, 127, 128, 129, 400)
    ]
    pairs = [(a, b) for a in texts for b in texts] + [
        (text[-len(text) // 3 :], text) for text in texts
    ]
    expected = [brute_force.spelling_score(*pair) for pair in pairs]
    assert score_batch(*map(pd.Series, zip(*pairs))).tolist() == pytest.approx(
        expected, abs=1.1e-6
    )


def test_score_and_validation_rule_examples(spark):
    expected = [
        ("Velmo Air Inc", "Velmo Air", 95.0, 1.0, 1),
        ("VELMO", "Velmo", 20.0, 1.0, 1),
        ("korrinbay", "Korrinbay - US", 80.0, 0.5, 2),
        ("Orba Noodle", "The Orba Noodle Company", 90.0, 0.5, 3),
        ("Tarnova Plc", "Tarnova", 90.0, 0.5, 4),
        ("Tarnova.com", "Tarnova", 90.0, 0.0, None),
        ("***", "***", 100.0, 1.0, None),
        (None, "Velmo", 0.0, 0.0, None),
    ]
    pairs = create_df(
        spark,
        "merchant_name string, company_name string",
        [row[:2] for row in expected],
    )
    validated = validate_pairs(score_fuzzy(pairs))
    assert set(
        collect_sorted(
            validated, "merchant_name", "company_name", "score", "jaccard", "rule"
        )
    ) == set(expected)
    assert collect_sorted(score_jaccard(pairs)) == collect_sorted(
        validated, "merchant_name", "company_name", "jaccard"
    )
