"""Tests for fuzzy matching: candidate generation recall and match selection rules."""

import random
import string
from functools import cache

import pandas as pd
import pytest

from spendlink.functions.spelling import score_batch
from spendlink.matching import blocks
from spendlink.matching.buckets import Tolerance
from spendlink.matching.candidates import CompanyIndex, block_candidates, profile_names
from spendlink.matching.evaluation import sample_links_for_review
from spendlink.matching.fuzzy import fuzzy_match
from spendlink.matching.pairs import score_fuzzy
from spendlink.matching.settings import MatchSettings
from spendlink.queries import matching
from spendlink.queries.inputs import Inputs
from tests.awkward_data import misspell
from tests.helpers import (
    assert_df_equal,
    broadcast_threshold,
    create_df,
    plan_of,
    collect_sorted,
    sides,
)


@cache
def near_misses() -> tuple[list[str], list[str], dict]:
    """Generate merchant and company names of varying length with random typos, and score every pair."""
    rng = random.Random(3)

    def generate_word() -> str:
        return "".join(rng.choices("aeiorstlnKPZé7", k=rng.choice([1, 2, 3, 5, 8, 12])))

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            name = misspell(name, rng)
        return name

    base_names = [
        " ".join(
            generate_word() for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 6, 11, 16]))
        )
        for _ in range(60)
    ]
    merchants, companies = (
        sorted({add_typos(name) for name in base_names for _ in range(n)})
        for n in (10, 5)
    )
    pairs = [(merchant, company) for merchant in merchants for company in companies]
    return (
        merchants,
        companies,
        dict(zip(pairs, score_batch(*map(pd.Series, zip(*pairs))))),
    )


@pytest.mark.parametrize("threshold", [55, 75, 85.5, 86, 88, 90, 92, 95, 100])
def test_candidates_hold_every_pair_that_reaches_the_threshold(spark, threshold):
    merchants, companies, scores = near_misses()
    candidates_df = block_candidates(
        *sides(spark, merchants, companies), Tolerance.for_score(threshold)
    )
    expected_pairs = {pair for pair, score in scores.items() if score >= threshold}
    assert len(expected_pairs) > 30
    assert (
        expected_pairs
        - set(collect_sorted(candidates_df, "merchant_name", "company_name"))
        == set()
    )


def test_tiling_skewed_buckets_preserves_recall(spark, as_if_large):
    test_candidates_hold_every_pair_that_reaches_the_threshold(spark, 90)


def test_key_filter_does_not_change_candidates(spark):
    input_dfs = sides(spark, *near_misses()[:2])
    expected = block_candidates(*input_dfs, Tolerance.for_score(90)).toArrow()
    with broadcast_threshold(spark, 200_000):
        filtered_df = block_candidates(*input_dfs, Tolerance.for_score(90))
        assert "filter_word" in plan_of(filtered_df)
        assert_df_equal(filtered_df, expected)


def test_blocking_prunes_most_pairs(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.1"))
    (total_pairs,) = (
        matching.market_blocks(spark, inputs.folder)
        .selectExpr("sum(candidate_pairs)")
        .first()
    )
    candidates_df = block_candidates(*inputs.match_sides(), Tolerance.for_score(90))
    assert candidates_df.count() < 0.002 * total_pairs


def test_common_suffix_generates_few_candidates(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("aeiourstlnmdkbp", k=12)).title() + " Holdings"
        for _ in range(2_000)
    ]
    candidates_df = block_candidates(
        *sides(spark, names[:1_000], names[1_000:]), Tolerance.for_score(90)
    )
    assert candidates_df.count() < 0.01 * 1_000 * 1_000


@pytest.mark.parametrize(
    "pattern",
    ["{} Assurance", "Hotel {}", " ".join(["{}"] * 9)],
    ids=["end", "start", "long"],
)
def test_join_compares_few_pairs_across_name_patterns(spark, pattern):
    rng, count = random.Random(5), 3_000
    brands = (
        ["".join(rng.choices(string.ascii_lowercase, k=10)).title() for _ in range(9)]
        for _ in range(2 * count)
    )
    names = [pattern.format(*words) for words in brands]
    (merchants, companies), tolerance = sides(
        spark, names[:count], names[count:]
    ), Tolerance.for_score(90)
    join_sides = CompanyIndex.build(companies, tolerance).sides(
        profile_names(merchants, "merchant_name", tolerance)
    )
    left, right = (
        side.entries().groupBy("bucket").count().toDF("bucket", col)
        for side, col in zip(join_sides, "ab")
    )
    total_pairs, max_bucket_pairs = (
        left.join(right, "bucket").selectExpr("sum(a * b)", "max(a * b)").first()
    )
    assert total_pairs < 0.02 * count**2 and max_bucket_pairs < count


def links(spark, merchants, companies, **settings) -> dict:
    matches_df = fuzzy_match(
        *sides(spark, merchants, companies), MatchSettings(**settings)
    )
    return dict(collect_sorted(matches_df, "merchant_name", "company_name"))


def test_breaks_ties_by_ascending_company_name(spark):
    assert links(spark, ["Velmo Air"], ["Velmo Air Ltd", "Velmo Air Inc"]) == {
        "Velmo Air": "Velmo Air Inc"
    }


@pytest.mark.parametrize("short", ["Ab", "Velmo"])
def test_finds_substring_candidates_at_max_length_ratio(spark, short):
    long = f"x{short}".ljust(8 * len(short), "y")
    candidates_df = block_candidates(
        *sides(spark, [short, long], [short, long]), Tolerance.for_score(90)
    )
    assert collect_sorted(score_fuzzy(candidates_df), "score") == [
        (90,),
        (90,),
        (100,),
        (100,),
    ]


def test_no_fallback_when_best_match_is_rejected(spark):
    assert links(spark, ["Tarnova Air"], ["Tarnova"]) == {"Tarnova Air": "Tarnova"}
    assert links(spark, ["Tarnova Air", "***"], ["Tarnova", "Air", "***"]) == {}


def test_long_names_are_matched_without_truncation(spark):
    rng = random.Random(7)
    text = " ".join("".join(rng.choices("aeiourstln", k=7)) for _ in range(400))
    suffix = text[-1_000:]
    altered_suffix = text[-1_000:-1] + "x"
    scored_df = score_fuzzy(
        block_candidates(
            *sides(spark, [text], [suffix, altered_suffix]), Tolerance.for_score(90)
        )
    )
    assert collect_sorted(scored_df.where("score >= 90"), "company_name", "score") == [
        (suffix, 90)
    ]


def test_thresholds_are_configurable(spark):
    pair = ["Orba Licensed Games"], ["Orba Games"]
    assert links(spark, *pair) == {}
    assert links(spark, *pair, fuzzy_threshold=85) == {
        "Orba Licensed Games": "Orba Games"
    }
    assert links(spark, *pair, fuzzy_threshold=85, jaccard_threshold=0.7) == {}


@pytest.mark.parametrize(
    "wrong",
    [
        {"fuzzy_threshold": 0},
        {"jaccard_threshold": 1.5},
        {"neighbors": 0},
        {"fuzzy_weight": -1},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        MatchSettings(**wrong)


def test_builds_match_inputs_and_filters_to_shared_markets(spark):
    purchases = [
        ("north", "A"),
        ("NORTH", "A"),
        ("North ", "A"),
        (None, "A"),
        ("south", None),
    ]
    records = [
        ("1", "B", "North"),
        ("2", "B", "NORTH"),
        (None, "C", "NORTH"),
        ("3", "D", "west"),
    ]
    names = blocks.get_distinct_names(
        create_df(spark, "market string, merchant_name string", purchases)
    )
    companies = blocks.get_linkable_accounts(
        create_df(spark, "id string, company_name string, market string", records)
    )
    assert collect_sorted(names) == [("NORTH", "A"), ("NORTH ", "A")]
    assert collect_sorted(companies) == [("NORTH", "B", "2"), ("WEST", "D", "3")]
    assert collect_sorted(blocks.get_shared_markets(names, companies)) == [("NORTH",)]
    assert collect_sorted(blocks.restrict_to_shared_markets(names, companies)) == [
        ("NORTH", "A")
    ]


def test_audit_sample_is_deterministic_and_weighted(spark):
    rows = [
        (market, f"name {n}", "firm", 90.0)
        for market, size in (("BIG", 500), ("SMALL", 3))
        for n in range(size)
    ]
    links_df = create_df(
        spark,
        "market string, merchant_name string, company_name string, score double",
        rows,
    )
    sample = collect_sorted(sample_links_for_review(links_df))
    assert [(row[0], *row[4:]) for row in sample] == [("BIG", 500, 25.0)] * 20 + [
        ("SMALL", 3, 1.0)
    ] * 3
    assert {row[:4] for row in sample} <= set(rows)
    assert collect_sorted(sample_links_for_review(links_df.repartition(7))) == sample
    assert collect_sorted(sample_links_for_review(links_df, seed=1)) != sample
