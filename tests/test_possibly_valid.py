"""Tests that neighbors that cannot pass validation are filtered out before fuzzy scoring."""

import pytest

from spendlink.matching import pairs, semantic
from tests.helpers import create_df, collect_sorted
from tests.test_spelling_match import near_misses
from tests.test_vector_match import make_search_inputs


@pytest.mark.parametrize("jaccard", [0.3, 1.0])
def test_prefilter_keeps_all_valid_pairs(spark, jaccard):
    similar_pairs = [pair for pair, score in near_misses()[2].items() if score >= 60]
    # Two edits across forty characters give a score of exactly 95.
    similar_pairs += [
        ("abcdefghijklmnopqrst", "xabcdefghijklmnopqrs"),
        ("Orba Orba", "Orba"),
        ("***", ""),
        (None, "Orba"),
    ]
    df = create_df(spark, "merchant_name string, company_name string", similar_pairs)
    expected = collect_sorted(
        pairs.validate_pairs(df, jaccard=jaccard).filter("is_valid")
    )
    prefiltered = pairs.prefilter_pairs(df, jaccard)
    assert len(expected) > 500
    assert (
        collect_sorted(
            pairs.validate_pairs(prefiltered, jaccard=jaccard).filter("is_valid")
        )
        == expected
    )


def test_unrelated_neighbors_are_not_scored(spark, monkeypatch):
    scored = []

    def spy_validate_pairs(df, **options):
        scored.extend(collect_sorted(df, "company_name"))
        return pairs.validate_pairs(df, **options)

    monkeypatch.setattr(semantic, "validate_pairs", spy_validate_pairs)
    inputs = make_search_inputs(
        spark,
        {"VELMO AIR": [1, 0]},
        dict.fromkeys(["Velmo Air", "Quarn Air", "Orba"], [1, 0]),
    )
    assert (
        collect_sorted(semantic.semantic_match(*inputs), "company_name")
        == scored
        == [("Velmo Air",)]
    )
