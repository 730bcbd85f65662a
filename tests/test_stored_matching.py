"""Tests for matcher state persisted between runs: the company index and the embeddings of normalized names."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from spendlink.matching import buckets
from spendlink.matching.blocks import get_linkable_accounts
from spendlink.matching.fuzzy import fuzzy_match
from spendlink.matching.semantic import semantic_match
from spendlink.matching.settings import MatchSettings
from spendlink.matching.vectors import embed_names
from spendlink.plans.company_index import get_or_build_company_index
from spendlink.plans.vector_store import VECTOR_TABLE, VectorStore
from spendlink.queries import jobs, matching
from spendlink.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import (
    assert_df_equal,
    broadcast_threshold,
    failing_call,
    create_df,
    plan_of,
    collect_sorted,
    sides,
    get_sql_model,
)


@pytest.fixture
def counted(spark):
    """Provide a spy encoder and a function that returns and clears the names encoded so far."""
    encoded_names = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))

    def encode(names):
        encoded_names.add(tuple(names))
        return [[len(name), 1] for name in names]

    def pop_encoded_names() -> list[str]:
        names, encoded_names.value = sorted(encoded_names.value), ()
        return names

    return lambda: encode, pop_encoded_names


def test_index_is_rebuilt_when_companies_or_threshold_change(spark, warehouse):
    def run_match(
        companies: list[str], settings: MatchSettings = MatchSettings()
    ) -> tuple[list, int]:
        names, accounts = sides(spark, ["Orba Licensed Games"], companies)
        with warehouse.update() as update:
            index = get_or_build_company_index(update, accounts, settings)
        with pytest.raises(ValueError, match="another fuzzy_threshold"):
            fuzzy_match(names, index, MatchSettings(fuzzy_threshold=70))
        return (
            collect_sorted(fuzzy_match(names, index, settings), "company_name"),
            warehouse.snapshot().version,
        )

    assert run_match(["Orba Games"]) == run_match(["Orba Games"]) == ([], 1)
    assert run_match(["Orba Games"], MatchSettings(fuzzy_threshold=85)) == (
        [("Orba Games",)],
        2,
    )
    assert run_match(["Orba Licensed Game"], MatchSettings(fuzzy_threshold=85)) == (
        [("Orba Licensed Game",)],
        3,
    )


def test_small_batch_does_not_shuffle_index_too_large_to_broadcast(spark, warehouse):
    companies = spark.range(2_000).selectExpr(
        "'M' AS market", "left(md5(string(id)), 12) || ' Air' AS company_name"
    )
    companies = companies.selectExpr("*", "company_name AS crm_id")
    names = create_df(
        spark, "market string, merchant_name string", [("M", "cfcd208495d5 Ai")]
    )
    with broadcast_threshold(spark, 50_000), warehouse.update() as update:
        links = fuzzy_match(names, get_or_build_company_index(update, companies))
        assert "SortMergeJoin" not in plan_of(links)
        assert collect_sorted(links, "crm_id") == [("cfcd208495d5 Air",)]


def test_each_normalized_name_is_encoded_once(spark, counted):
    encoder, pop_encoded_names = counted
    df = create_df(
        spark,
        "name string, clean_name int",
        [("Velmo Inc", 1), ("VELMO", 2), ("VELMO", 2), (None, 3)],
    )
    embedded = embed_names(df.repartition(3), "name", encoder)
    assert collect_sorted(embedded, "clean_name", "embedding") == [
        (1, [5, 1]),
        (2, [5, 1]),
        (2, [5, 1]),
        (3, [0, 1]),
    ]
    assert pop_encoded_names() == ["", "velmo"]


def test_vector_store_encodes_only_missing_names_and_isolates_models(
    spark, warehouse, counted
):
    (encoder, pop_encoded_names), names = counted, create_df(
        spark, "name string", [("Velmo Inc",), ("VELMO",), ("***",), (None,)]
    )
    with failing_call(Warehouse, "_publish"):
        VectorStore(warehouse, "a/b 'c'", encoder).refresh(names, "name")
    pop_encoded_names()
    store = VectorStore(Warehouse(spark, warehouse.root), "a/b 'c'", encoder)
    assert (store.refresh(names, "name"), pop_encoded_names()) == (2, ["", "velmo"])
    assert (store.refresh(names, "name"), pop_encoded_names()) == (0, [])
    extended_names = names.union(create_df(spark, "name string", [("Orba",)]))
    assert (store.refresh(extended_names, "name"), pop_encoded_names()) == (1, ["orba"])

    def make_3d_encoder():
        return lambda names: [[0, 0, 7]] * len(names)

    assert (
        VectorStore(warehouse, "newer", make_3d_encoder).refresh(names.limit(1), "name")
        == 1
    )
    with pytest.raises(ValueError, match="another model"):
        VectorStore(warehouse, "newer", encoder).refresh(extended_names, "name")
    assert collect_sorted(warehouse.read(VECTOR_TABLE)) == [
        ("a/b 'c'", "", 1, [0, 1]),
        ("a/b 'c'", "orba", 2, [4, 1]),
        ("a/b 'c'", "velmo", 1, [5, 1]),
        ("newer", "velmo", 3, [0, 0, 7]),
    ]


def test_repeated_match_reuses_stored_embeddings(spark, warehouse, counted):
    encoder, pop_encoded_names = counted
    names, companies = sides(
        spark,
        ["VELMO_AIR Inc", "Velmo-Air", "Unrelated"],
        ["Velmo Air", "The Velmo Air"],
    )
    for expected_names in (["the velmo air", "velmo air"], []):
        caching_encoder = VectorStore(
            Warehouse(spark, warehouse.root), "lengths", encoder
        ).as_encoder()
        assert (
            collect_sorted(
                semantic_match(names, companies, caching_encoder), "company_name"
            )
            == [("Velmo Air",)] * 2
        )
        assert pop_encoded_names() == expected_names


def test_stored_embeddings_match_raw_name_embeddings(spark, awkward):
    stored = jobs.refresh_vector_store(spark, awkward).toArrow()
    assert_df_equal(
        stored.drop("embedding"), get_sql_model(awkward).table("encoded_name_runs")
    )
    vectors = {
        (model, name): vector for model, name, _, vector in collect_sorted(stored)
    }
    for raw_name, vector in collect_sorted(matching.embed_names(spark, awkward)):
        clean_name = brute_force.clean_name(raw_name)
        assert vectors["v1", clean_name] == vector == vectors["v2", clean_name][::-1]
