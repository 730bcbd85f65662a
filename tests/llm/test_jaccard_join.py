"""Tests that the parity-sketch join finds the same similar pairs as a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spendlink.functions.expressions import aliased_columns
from spendlink.llm import jaccard_join, loose_groups
from spendlink.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from spendlink.llm.parity_sketches import (
    ShingleSets,
    SimilarityConfig,
    block_signatures,
)
from tests.helpers import create_df, collect_sorted, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    apply_random_edits,
    generate_words,
    shingles,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate near-duplicates straddling the threshold and size bands, a similarity chain, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 60)
    for size in (4, 9, 12, 19, 35, 66, 70, 131, 260):
        base_words = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, 1 + size // 30))[
                rng.randint(0, size // 8) :
            ]
            for _ in range(14)
        ]
    chain = generate_words(rng, 260)
    texts += [chain[n : n + 100] for n in range(0, 160, 4)] + [
        passage + generate_words(rng, n) for n in range(30)
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *(" ".join(words) for words in texts)]


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> tuple[list[set], dict]:
    sets = [
        shingles(
            WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE)),
            similarity.width,
        )
        for text in texts
    ]
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    jaccard_scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return sets, {
        pair: score
        for pair, score in jaccard_scores.items()
        if score >= Fraction(str(similarity.threshold))
    }


def reference_components(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    sets, similar_pairs = brute_force_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    for a, b in similar_pairs:
        min_id, max_id = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return [
        (n, len(sets[n]), label, component_ids.count(label))
        for n, label in enumerate(component_ids)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_similar_sets_share_signature_after_pruning_and_have_bounded_sketch_distance(
    width, threshold
):
    similarity = SimilarityConfig(width, threshold)
    texts = [text or "" for text in generate_near_duplicates(width)]
    expected, similar_pairs = brute_force_similar_pairs(texts, similarity)
    sets = ShingleSets.of(pa.array(texts), width)
    assert sets.sizes.tolist() == list(map(len, expected))
    retained_signatures = [
        {
            signature
            for band in bands
            for signature in sorted(band["signatures"])[band["spare"] :]
        }
        for bands in block_signatures(sets, similarity).to_pylist()
    ]
    sketches = sets.folded(4)
    for a, b in similar_pairs:
        assert retained_signatures[a] & retained_signatures[b]
        assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= len(
            expected[a] ^ expected[b]
        )


@pytest.mark.parametrize(
    ("similarity", "tile_bytes"),
    [(SimilarityConfig(3, 0.9), "4000"), (SimilarityConfig(), "2000000")],
)
def test_components_match_brute_force(spark, as_if_large, similarity, tile_bytes):
    texts = generate_near_duplicates(9)
    with session_settings(spark, {jaccard_join.TILE_BYTES_CONFIG_KEY: tile_bytes}):
        components_df = near_duplicate_components(
            documents(spark, enumerate(texts)), similarity
        )
    assert collect_sorted(components_df) == reference_components(texts, similarity)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = generate_near_duplicates(10)
    sets, similar_pairs = brute_force_similar_pairs(texts, SimilarityConfig())
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    with session_settings(spark, {jaccard_join.TILE_BYTES_CONFIG_KEY: "6000"}):
        pairs, membership = find_similar_pairs(documents(spark, enumerate(texts)))
    assert collect_sorted(membership) == list(enumerate(canonical_ids))
    assert collect_sorted(pairs) == [
        (a, b, float(score))
        for (a, b), score in similar_pairs.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    words = generate_words(random.Random(11), 150_000)
    rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A B"),
        (4, "a b"),
        (4, "other"),
        (None, "alone"),
        (5, None),
        (5, None),
    ]
    rows += [
        (7, " ".join(words)),
        (6, " ".join(words[9_000:])),
        (8, " ".join(words[:60_000])),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "IF(doc_id > 5, 'long', text)"
    )
    assert collect_sorted(deduped_df) == [
        (3, "a b"),
        (4, "other"),
        (5, None),
        (5, None),
        (6, "long"),
        (8, "long"),
        (None, "alone"),
    ]


def test_large_groups_need_at_most_one_comparison_per_document(spark, monkeypatch):
    rng = random.Random(12)
    base_words = generate_words(rng, 200)
    common_line = generate_words(rng, 25)
    template = generate_words(rng, 200)
    near_duplicates = [apply_random_edits(rng, base_words, 2) for _ in range(2_000)]
    with_common_line = [common_line + generate_words(rng, 60) for _ in range(2_000)]
    below_threshold = [template + generate_words(rng, 28) for _ in range(2_000)]
    comparison_counts = []
    original_tiles = jaccard_join._Verifier._tiles

    def spy_tiles(self, members):
        tiles_df = original_tiles(self, members)
        pair_counts_df = tiles_df.groupBy("group", "tile").agg(
            *aliased_columns(pairs="count_if(asks) * count_if(answers)")
        )
        comparison_counts.extend(
            n_pairs for (n_pairs,) in collect_sorted(pair_counts_df, "pairs")
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join._Verifier, "_tiles", spy_tiles)
    texts = map(" ".join, near_duplicates + with_common_line + below_threshold)
    components_df = near_duplicate_components(documents(spark, enumerate(texts)))
    assert collect_sorted(components_df.groupBy("component_size").count()) == [
        (1, 4_000),
        (2_000, 2_000),
    ]
    assert sum(comparison_counts) <= 4_000 and max(comparison_counts) < 1_000


def test_loose_group_pairs_are_compared_at_most_once(spark, monkeypatch):
    rng = random.Random(27)
    similarity = SimilarityConfig(3, 0.9)
    slots = [(generate_words(rng, 24), generate_words(rng, 6)) for _ in range(12)]
    texts = [
        " ".join(
            word for fixed, choices in slots for word in [*fixed, rng.choice(choices)]
        )
        for _ in range(400)
    ]
    tile_dfs = []
    original_tiles = jaccard_join._Verifier._tiles
    monkeypatch.setattr(
        jaccard_join._Verifier,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    expected = reference_components(texts, similarity)
    assert (
        collect_sorted(
            near_duplicate_components(documents(spark, enumerate(texts)), similarity)
        )
        == expected
    )
    assert 20 < sum(size > 1 for *_, size in expected) < 380

    agg_exprs = aliased_columns(
        asking="collect_list(IF(asks, node, NULL))",
        answering="collect_list(IF(answers, node, NULL))",
    )
    comparison_counts = Counter()
    for probe_nodes, build_nodes in collect_sorted(
        tile_dfs[-1].groupBy("group", "tile").agg(*agg_exprs), "asking", "answering"
    ):
        comparison_counts.update(
            {frozenset([a, b]) for a in probe_nodes for b in build_nodes if a != b}
        )
    assert set(comparison_counts.values()) == {1}


def test_large_loose_group_compares_small_fraction_of_pairs(spark, monkeypatch):
    rng, n_docs = random.Random(31), 4_000
    slots = [(generate_words(rng, 23), generate_words(rng, 10)) for _ in range(12)]
    suffix = generate_words(rng, 12)
    choice_indices = np.random.default_rng(31).integers(0, 10, (n_docs, 12))
    pages = (
        [
            word
            for (fixed, choices), n in zip(slots, row)
            for word in [*fixed, choices[n]]
        ]
        for row in choice_indices
    )
    texts = [" ".join(page + suffix) for page in pages]
    tile_dfs = []
    original_tiles = jaccard_join._Verifier._tiles
    monkeypatch.setattr(
        jaccard_join._Verifier,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    components_df = near_duplicate_components(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.9)
    )

    # Each differing slot changes 3 of a page's 298 shingles, so similar pages can differ in up to five slots.
    component_ids = np.arange(n_docs)
    for row in choice_indices:
        neighbor_components = component_ids[(choice_indices != row).sum(axis=1) <= 5]
        component_ids[np.isin(component_ids, neighbor_components)] = (
            neighbor_components.min()
        )
    assert (
        collect_sorted(components_df, "doc_id", "component_id")
        == list(enumerate(component_ids))
        and len(set(component_ids)) < 3_800
    )
    agg_exprs = aliased_columns(
        mutual="count_if(asks AND answers)", pairs="count_if(asks) * count_if(answers)"
    )
    tile_counts = collect_sorted(
        tile_dfs[-1].groupBy("group", "tile").agg(*agg_exprs), "pairs", "mutual"
    )
    assert (
        sum(
            n_pairs - n_mutual * (n_mutual + 1) // 2
            for n_pairs, n_mutual in tile_counts
        )
        < 0.25 * n_docs**2 / 2
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(1, 0.5)]
)
def test_similar_sets_of_any_size_share_subgroup_after_repeated_splits(
    spark, similarity
):
    sets, similar_pairs = brute_force_similar_pairs(
        [text for text in generate_near_duplicates(32) if len(text or "") < 110],
        similarity,
    )
    rows = [
        (node, len(shingle_set), hash(shingle))
        for node, shingle_set in enumerate(sets)
        for shingle in shingle_set
    ]
    shingles_df = create_df(spark, "node long, size long, shingle long", rows)
    members = shingles_df.selectExpr("0L AS group", "node").distinct()
    members = loose_groups._with_tokens(members, lambda nodes: shingles_df, similarity)
    for _ in range(3):
        members = loose_groups._explode_by_token(members).drop("parent")
    subgroups = dict(
        collect_sorted(
            members.groupBy("node").agg(*aliased_columns(parts="collect_set(group)"))
        )
    )
    assert len(similar_pairs) > 30 and all(
        set(subgroups[a]) & set(subgroups[b]) for a, b in similar_pairs
    )
