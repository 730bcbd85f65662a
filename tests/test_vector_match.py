"""Tests for semantic matching: encoders, nearest neighbor search, reranking and match selection."""

import sys
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlink.matching import neighbors, pivots, pretrained
from spendlink.matching.neighbors import approx_knn_join, knn_join
from spendlink.matching.resolve import link_names
from spendlink.matching.semantic import rerank_pairs, semantic_match
from spendlink.matching.settings import MatchSettings
from spendlink.matching.vectors import embed_names, l2_normalize_rows
from spendlink.queries import matching
from spendlink.queries.inputs import Inputs
from tests import brute_force
from tests.helpers import (
    area_under_roc,
    create_df,
    collect_sorted,
    session_settings,
    sides,
    write_sources,
)
from tests.tiny_models import write_word_model


def make_search_inputs(spark, merchants: dict, companies: dict) -> tuple:
    rows = [(name, list(vector)) for name, vector in (merchants | companies).items()]
    return *sides(spark, merchants, companies), create_df(
        spark, "raw_name string, embedding array<float>", rows
    )


def compute_pairwise_cosines(merchants: dict, companies: dict) -> pd.Series:
    left, right = (
        l2_normalize_rows(np.array(list(side.values()), np.float32))
        for side in (merchants, companies)
    )
    return pd.DataFrame(
        (left @ right.T).round(6), list(merchants), list(companies)
    ).stack()


@pytest.mark.parametrize(
    ("tile_rows", "min_cosine"), [(1_000, -1), (16, -1), (1_000, 0.9), (16, 0.9)]
)
def test_knn_join_matches_brute_force_across_tile_sizes(spark, tile_rows, min_cosine):
    # Draw from few distinct vectors to produce many ties and some zero vectors.
    rng = np.random.default_rng(0)
    merchants, companies = (
        {f"{prefix}{n}": rng.integers(-1, 2, 3) for n in range(70)} for prefix in "mc"
    )
    expected = []
    for merchant, cosines in compute_pairwise_cosines(merchants, companies).groupby(
        level=0
    ):
        ranked = sorted(
            cosines[merchant].items(), key=lambda item: (-item[1], item[0])
        )[:10]
        expected += [
            (merchant, c, n, cos)
            for n, (c, cos) in enumerate(ranked, 1)
            if n == 1 or cos >= min_cosine
        ]
    neighbors_df = knn_join(
        *make_search_inputs(spark, merchants, companies),
        min_cosine=min_cosine,
        tile_rows=tile_rows,
    )
    assert collect_sorted(neighbors_df.drop("market")) == sorted(expected)


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, -1), (64, -1), (64, 0.95)])
def test_exact_search_prunes_clusters_without_neighbors(
    monkeypatch, dimensions, min_cosine
):
    rng = np.random.default_rng(2)
    count = 6_000
    pair_counts = []
    centers = rng.standard_normal((12, dimensions))
    points = (
        centers[rng.integers(0, 12, 2 * count)]
        + rng.normal(0, 0.25, (2 * count, dimensions))
    ).astype(np.float32)
    points[[0, -1]] = 0
    names = [f"{n:05d}" for n in range(2 * count)]
    columns = {
        "market": names,
        "name": names,
        "is_company": np.arange(2 * count) < count,
        "embedding": list(points),
    }
    original = neighbors._contenders
    monkeypatch.setattr(
        neighbors,
        "_contenders",
        lambda *a: pair_counts.append(len(a[0]) * len(a[1])) or original(*a),
    )
    actual = neighbors._find_nearest_in_tile(
        pa.table(columns), 10, min_cosine, keep_nearest=True
    )
    assert sum(pair_counts) < 0.5 * count**2

    cosines = (
        l2_normalize_rows(points[count:]) @ l2_normalize_rows(points[:count]).T
    ).round(6)
    expected = [
        (names[count + row], rank, names[column])
        for row, nearest in enumerate(np.argsort(-cosines, kind="stable")[:, :10])
        for rank, column in enumerate(nearest, 1)
        if rank == 1 or cosines[row, column] >= min_cosine
    ]
    assert (
        collect_sorted(actual, "merchant_name", "neighbor_rank", "company_name")
        == expected
    )


@pytest.mark.parametrize("sample_bytes", [pivots.SAMPLE_BYTES, 64 * 4])
def test_pivots_prune_tiles_before_shuffle_without_changing_results(
    spark, monkeypatch, sample_bytes
):
    rng = np.random.default_rng(4)
    count = 4_000
    tile_rows = 500
    centers = rng.standard_normal((24, 64))
    points = (
        centers[rng.integers(0, 24, 2 * count)] + rng.normal(0, 0.25, (2 * count, 64))
    ).astype(np.float32)
    # Company edge cases: a zero vector, an outlier, and skew from many identical vectors.
    points[0], points[1], points[2:900], points[-1] = (
        0,
        rng.standard_normal(64),
        points[2],
        0,
    )
    companies, merchants = (
        {f"{n:05d}": points[n] for n in range(start, start + count)}
        for start in (0, count)
    )
    shuffled_dfs = []
    original_spread = neighbors.spread
    monkeypatch.setattr(
        neighbors,
        "spread",
        lambda df, *keys: shuffled_dfs.append(df) or original_spread(df, *keys),
    )
    monkeypatch.setattr(pivots, "SAMPLE_BYTES", sample_bytes)
    neighbors_df = knn_join(
        *make_search_inputs(spark, merchants, companies), tile_rows=tile_rows
    )

    nearest = np.argsort(
        -(
            l2_normalize_rows(points[count:]) @ l2_normalize_rows(points[:count]).T
        ).round(6),
        kind="stable",
    )[:, :10]
    expected = [
        (name, rank, f"{n:05d}")
        for name, top_k in zip(merchants, nearest)
        for rank, n in enumerate(top_k, 1)
    ]
    assert (
        collect_sorted(neighbors_df, "merchant_name", "neighbor_rank", "company_name")
        == expected
    )
    tile_sizes = [
        size
        for *_, size in collect_sorted(
            shuffled_dfs[0].groupBy("column", "tile").count()
        )
    ]
    unpruned_row_count = 2 * count * (count // tile_rows)
    assert max(tile_sizes) < 2.5 * tile_rows
    assert sum(tile_sizes) <= (
        0.4 * unpruned_row_count if sample_bytes > 1_000 else unpruned_row_count
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 3, 16]),
    st.integers(1, 400),
    st.sampled_from([-1, 0.9]),
)
def test_pruning_keeps_every_grid_column_containing_a_neighbor(
    seed, dimensions, count, min_cosine
):
    rng = np.random.default_rng(seed)
    num_columns = 7
    k = 3
    merchants, companies = (
        l2_normalize_rows(rng.integers(-3, 4, (size, dimensions)))
        for size in (60, count)
    )
    market_map = pivots.MarketMap.fit(companies[::2])
    cells, cosines = market_map.nearest_cells(companies)
    cell_stats = pd.Series(cosines).groupby(cells).agg(["size", "min"])
    market_map = market_map.with_cells(
        cell_stats.index, cell_stats["size"], cell_stats["min"]
    )
    company_columns = market_map.own_columns(
        cells, rng.integers(-(2**63), 2**63, count), num_columns
    )
    cosines = (merchants @ companies.T).round(6)
    top_cosines = -np.sort(-cosines)[:, :k]
    is_neighbor = cosines >= np.minimum(
        np.maximum(top_cosines[:, -1:], min_cosine), top_cosines[:, :1]
    )
    assert market_map.columns_in_reach(merchants, num_columns, k, min_cosine)[
        :, company_columns
    ][is_neighbor].all()


@pytest.mark.parametrize(("directions", "share_met"), [(64, 0.4), (512, 0.06)])
def test_large_market_cells_have_high_recall_and_low_collision_rate(
    directions, share_met
):
    rng = np.random.default_rng(3)
    targets = l2_normalize_rows(rng.standard_normal((1_000, 64)))
    noise = rng.standard_normal((1_000, 64))
    queries = 0.7 * targets + np.sqrt(0.51) * l2_normalize_rows(
        noise - (noise * targets).sum(axis=1, keepdims=True) * targets
    )
    counts = pd.Series([directions] * 1_000)
    target_cells, query_cells = (
        [*map(set, neighbors._assign_nearest_cells(pd.Series(list(side)), counts))]
        for side in (targets, queries)
    )
    assert np.mean([bool(a & b) for a, b in zip(target_cells, query_cells)]) >= 0.95
    assert (
        np.mean([len(a & b) for a in target_cells[:200] for b in query_cells[200:400]])
        < share_met
    )


def test_approx_knn_join_meets_recall_target_near_cosine_threshold(spark):
    rng = np.random.default_rng(1)
    targets = l2_normalize_rows(rng.standard_normal((5_000, 64)))
    noise = rng.standard_normal((1_000, 64))
    orthogonal_noise = l2_normalize_rows(
        noise - (noise * targets[:1_000]).sum(axis=1, keepdims=True) * targets[:1_000]
    )
    merchants = {
        f"m{n}": 0.71 * targets[n] + np.sqrt(1 - 0.71**2) * orthogonal_noise[n]
        for n in range(1_000)
    }
    companies = {f"c{n}": vector for n, vector in enumerate(targets)}
    results = collect_sorted(
        approx_knn_join(*make_search_inputs(spark, merchants, companies))
    )
    true_matches = [row for row in results if row[1][1:] == row[2][1:]]
    assert len(true_matches) >= 950
    assert {row[3:] for row in true_matches} == {(1, 0.71)}
    assert len({row[:3] for row in results}) == len(results)


def test_approx_knn_join_meets_recall_target_on_sample_data(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.1"))
    merchants_df, companies_df = inputs.match_sides()
    columns = "market", "merchant_name", "company_name", "cosine"
    exact = set(
        collect_sorted(
            knn_join(merchants_df, companies_df, inputs.vectors()).where(
                "cosine >= 0.7"
            ),
            *columns,
        )
    )
    approximate = set(
        collect_sorted(
            approx_knn_join(merchants_df, companies_df, inputs.vectors()), *columns
        )
    )
    assert len(exact & approximate) >= 0.95 * len(exact)


def test_invalid_top_candidate_falls_back_only_within_top_k(spark):
    inputs = make_search_inputs(
        spark, {"VELMO": [1, 0]}, {"Unrelated": [1, 0], "Velmo": [1, 0.2]}
    )
    assert collect_sorted(semantic_match(*inputs), "company_name", "crm_id") == [
        ("Velmo", "id Velmo")
    ]
    assert semantic_match(*inputs, MatchSettings(neighbors=1)).isEmpty()


def test_builtin_encoder_separates_matches_from_non_matches(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    vectors = dict(collect_sorted(matching.embed_names(spark, source_dir)))
    vectors_by_clean_name = {}
    for name, vector in vectors.items():
        clean_name = brute_force.clean_name(name)
        assert np.linalg.norm(vector) == pytest.approx(1 if clean_name else 0, abs=1e-4)
        assert vectors_by_clean_name.setdefault(clean_name, vector) == vector
    reviews = pd.read_parquet(f"{source_dir}/match_reviews.parquet").dropna(
        subset="is_match"
    )
    reviews = reviews[
        reviews.merchant_name.isin(vectors) & reviews.company_name.isin(vectors)
    ]
    cosines = reviews.apply(
        lambda row: np.dot(vectors[row.merchant_name], vectors[row.company_name]),
        axis=1,
    )
    assert area_under_roc(cosines, reviews.is_match) >= 0.85


def test_custom_models_receive_normalized_names(spark):
    def load_encoder():
        return lambda names: [[len(name), 1] for name in names]

    def load_scorer():
        return lambda *columns: [
            9.0 * (pair == ("velmo air", "the velmo air")) for pair in zip(*columns)
        ]

    merchants_df, companies_df = sides(
        spark, ["VELMO_AIR Inc"], ["Velmo Air", "The Velmo Air"]
    )
    assert collect_sorted(
        embed_names(merchants_df, "merchant_name", load_encoder), "embedding"
    ) == [([9.0, 1.0],)]
    assert collect_sorted(
        semantic_match(merchants_df, companies_df, load_encoder), "company_name"
    ) == [("Velmo Air",)]
    assert collect_sorted(
        semantic_match(merchants_df, companies_df, load_encoder, scorer=load_scorer),
        "company_name",
    ) == [("The Velmo Air",)]


@pytest.fixture
def onnx_models(tmp_path) -> dict[str, str]:
    return {
        pretrained.ENCODER_CONFIG_KEY: write_word_model(
            tmp_path / "encoder", {"velmo": [2, 0], "air": [0, 4]}, False
        ),
        pretrained.SCORER_CONFIG_KEY: write_word_model(
            tmp_path / "scorer", {"the": [7], "air": [0.5]}, True
        ),
    }


def test_onnx_models_run_on_executors(spark, onnx_models):
    encoder_path, scorer_path = onnx_models.values()
    rows = [("Velmo Air", "The Velmo"), ("VELMO", "x")]
    pairs_df = create_df(
        spark, "merchant_name string, company_name string", rows
    ).coalesce(1)
    for pooling, expected in {
        "first": [[2, 0], [2, 0]],
        "mean": [[1, 2], [2, 0]],
    }.items():
        embeddings_df = embed_names(
            pairs_df,
            "merchant_name",
            pretrained.pretrained_encoder(encoder_path, pooling),
        )
        assert [
            vector for (vector,) in collect_sorted(embeddings_df, "embedding")
        ] == expected
    assert collect_sorted(
        rerank_pairs(pairs_df, pretrained.pretrained_scorer(scorer_path)),
        "rerank_score",
    ) == [(0.0,), (7.5,)]


def test_non_onnx_models_load_with_sentence_transformers(monkeypatch):
    stub_module = SimpleNamespace(
        SentenceTransformer=lambda model: SimpleNamespace(
            encode=lambda names: (model, names)
        ),
        CrossEncoder=lambda model: SimpleNamespace(
            predict=lambda pairs: (model, pairs)
        ),
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    names = np.array(["velmo"], object)
    assert pretrained.pretrained_encoder("some-encoder")()(names) == (
        "some-encoder",
        ["velmo"],
    )
    assert pretrained.pretrained_scorer("some-scorer")()(names, names) == (
        "some-scorer",
        [("velmo", "velmo")],
    )


def test_configured_models_link_only_names_missed_by_fuzzy_matching(
    spark, tmp_path, onnx_models
):
    source_dir = write_sources(
        tmp_path / "tables",
        merchant_transactions=[
            {"market": "M", "merchant_name": name}
            for name in ("Velmo Air", "VELMO AIR")
        ],
        raw_crm_accounts=[
            {"market": "M", "company_name": name}
            for name in ("Velmo Air", "The Velmo Air")
        ],
    )
    columns = "merchant_name", "company_name", "encoder_model", "scorer_model"
    fallback_matches = collect_sorted(
        matching.pretrained_semantic_match(spark, source_dir), *columns
    )
    assert fallback_matches == [
        ("VELMO AIR", "Velmo Air", "stand-in: character trigrams", "stand-in: cosine")
    ]
    with session_settings(spark, onnx_models):
        onnx_matches = collect_sorted(
            matching.pretrained_semantic_match(spark, source_dir), *columns
        )
    assert onnx_matches == [("VELMO AIR", "The Velmo Air", *onnx_models.values())]
