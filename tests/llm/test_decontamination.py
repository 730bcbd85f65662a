"""Tests that the containment search finds the same benchmark items as a brute-force all-pairs comparison."""

import random
import re

import pytest

from spendlink.llm import decontamination
from spendlink.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.helpers import broadcast_threshold, create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    shingles,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55), (3, 100), (1, 90)])
def test_containment_search_matches_brute_force(spark, as_if_large, width, percent):
    rng = random.Random(width)
    prefix = generate_words(rng, 8)
    items = [
        prefix[: n % 9] + generate_words(rng, size)
        for n, size in enumerate([1, 2, 5, 6, 9, 14, 24, 40, 90, 300] * 2)
    ]
    items += [generate_words(rng, size) for size in (1, 2, 3, 4)] + [prefix[-2:]]
    leaks = (
        apply_random_edits(rng, item, rng.randint(0, 1 + len(item) // 15))
        for item in items * 8
    )
    texts = [
        *items,
        *(
            generate_words(rng, rng.choice([0, 3, 200])) + leak + prefix
            for leak in leaks
        ),
    ]
    shingles_by_doc = (
        set().union(*(shingles(words, n + 1) for n in range(width))) for words in texts
    )
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        for item_id, item_shingles in enumerate(
            shingles(words, width) for words in items
        )
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    benchmark = create_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark,
        width,
        percent / 100,
    )
    assert collect_sorted(matches_df.drop("containment")) == expected


def test_finds_item_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    question = "Which of these rivers is the longest one in the made-up land of Velmo?"
    reformatted_question = re.sub(" (?=[lt])", ",\n", question).upper()
    contaminated_text = " ".join(
        [*generate_words(random.Random(13), 200_000), reformatted_question]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, contaminated_text),
        (50, "same id, but clean"),
        (None, question),
        (None, question),
    ]
    docs = documents(spark, rows)
    items = create_df(
        spark,
        ITEM_SCHEMA,
        [(1, question), (1, question), (2, None), (3, "?!"), (None, "words two")],
    )
    assert collect_sorted(find_benchmark_items(docs, items)) == [
        (50, 1, 11, 11, 1.0),
        (None, 1, 11, 11, 1.0),
    ]
    assert collect_sorted(drop_contaminated(docs, items)) == [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "same id, but clean"),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_finds_short_and_unspaced_items_at_end_of_long_text(spark):
    # These questions are synthetic.
    questions = [
        "Velmo?",
        "Korrin Bay",
        "Name Orba's river.",
        "Who painted Tarn Harbor?",
        "谁画了韦尔莫港口的那幅画？",
        "ใครวาด",
    ]
    long_text = " ".join(generate_words(random.Random(25), 20_000))
    near_misses = "who painted the Tarn Harbor, Bay Korrin 谁画了"
    texts = [f"{long_text} 他们问{suffix}" for suffix in (*questions, near_misses)]
    docs = documents(spark, enumerate(texts))
    items = create_df(spark, ITEM_SCHEMA, enumerate(questions))
    assert collect_sorted(find_benchmark_items(docs, items)) == [
        (n, n, k, k, 1.0) for n, k in enumerate([1, 1, 1, 1, 8, 2])
    ]
    assert collect_sorted(drop_contaminated(docs, items), "doc_id") == [
        (len(questions),)
    ]


@pytest.mark.parametrize("broadcast_bytes", [300, 2**25])
def test_frequent_leak_is_verified_using_only_item_shingles(
    spark, monkeypatch, broadcast_bytes
):
    rng = random.Random(14)
    item = generate_words(rng, 24)
    texts = (
        " ".join(generate_words(rng, 400) + (item if n % 3 == 0 else []))
        for n in range(300)
    )
    shingle_dfs = []
    original_suspect_shingles = decontamination._suspect_shingles

    def spy_suspect_shingles(*args):
        shingle_dfs.append(original_suspect_shingles(*args))
        return shingle_dfs[0]

    monkeypatch.setattr(decontamination, "_suspect_shingles", spy_suspect_shingles)
    with broadcast_threshold(spark, broadcast_bytes):
        matches_df = find_benchmark_items(
            documents(spark, enumerate(texts)),
            create_df(spark, ITEM_SCHEMA, [(7, " ".join(item))]),
        )
        assert collect_sorted(matches_df) == [
            (n, 7, 20, 20, 1.0) for n in range(0, 300, 3)
        ]
        assert shingle_dfs[0].count() == 100 * 20
