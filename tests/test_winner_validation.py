"""Tests that fuzzy matching validates only the top-scoring candidate for each merchant name."""

from spendlink.matching import fuzzy, pairs
from tests.helpers import collect_sorted, sides


def test_fuzzy_match_validates_only_top_candidate(spark, monkeypatch):
    validated_companies = []

    def spy_validate_pairs(pairs_df, **kwargs):
        validated_companies.extend(collect_sorted(pairs_df, "company_name"))
        return pairs.validate_pairs(pairs_df, **kwargs)

    monkeypatch.setattr(fuzzy, "validate_pairs", spy_validate_pairs)
    matches_df = fuzzy.fuzzy_match(
        *sides(spark, ["Velmo Air"], ["Velmo Air", "Velmo Airs", "Velmo"])
    )
    assert (
        collect_sorted(matches_df, "company_name")
        == validated_companies
        == [("Velmo Air",)]
    )
