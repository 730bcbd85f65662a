"""Tests that the manifest matches an in-memory Merkle tree and that its proofs detect every change."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from spendlink.llm import queries
from spendlink.llm.documents import SCHEMAS
from spendlink.llm.merkle_manifest import (
    audit_rows,
    build_manifest,
    diff_against_manifest,
    verify_proofs,
)
from spendlink.sources.checkpoints import scratch_table
from tests.helpers import create_df, plan_of, collect_sorted
from tests.llm import plain_merkle
from tests.llm.corpora import EDGE_CASE_TEXTS


def assert_matches_reference(manifest, rows: list[dict], fanout: int = 8) -> None:
    actual = verify_proofs(manifest).toArrow().to_pylist()
    assert all(row["verified"] for row in actual)
    proofs = [
        (
            r["leaf"],
            r["subroot"],
            r["root"],
            [tuple(step.values()) for step in r["proof"]],
        )
        for r in actual
    ]
    expected = [
        (*hashes, row.get("doc_id"))
        for row, *hashes in plain_merkle.build_reference_manifest(rows, fanout)
    ]
    assert sorted(
        (*proof, row["doc_id"]) for proof, row in zip(proofs, actual)
    ) == sorted(expected)


@pytest.mark.parametrize("fanout", [3, 8])
def test_manifest_matches_reference_at_tree_level_boundaries(
    spark, as_if_large, fanout
):
    # The U+FFFF and emoji language keys sort differently in UTF-16 than in UTF-8.
    group_sizes = {
        None: 9,
        "": 1,
        "-": 2,
        "de": 8,
        "en": 65,
        "é": 27,
        "￿": 7,
        "🙂": 64,
        **dict.fromkeys("ABC", 1),
    }
    rows = [
        {
            "doc_id": (7 * n) % 100 - 20,
            "lang": lang,
            "text": EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            "n_chars": n % 3 or None,
        }
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    rows += [
        {"lang": "tied", "doc_id": doc_id, "source": source}
        for doc_id in (None, 1)
        for source in ("a", "b", "b")
    ]
    rows += [{"doc_id": 2**62, "lang": "long", "text": "é" * 3_000_000}]
    assert_matches_reference(
        build_manifest(
            create_df(spark, SCHEMAS["documents"], rows).repartition(5), fanout=fanout
        ),
        rows,
        fanout,
    )


def test_manifest_matches_reference_on_sample_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    assert_matches_reference(
        queries.document_proofs(spark, str(corpus_dir)),
        pq.read_table(corpus_dir / "documents.parquet").to_pylist(),
    )


def test_single_row_leaf_equals_root(spark):
    leaf = plain_merkle.digest("-----")
    manifest = build_manifest(create_df(spark, SCHEMAS["documents"], [{}]))
    assert collect_sorted(verify_proofs(manifest)) == [
        (None, None, leaf, leaf, leaf, [], leaf, True)
    ]
    with pytest.raises(ValueError):
        build_manifest(manifest, fanout=1)


def test_audit_rejects_changed_and_added_rows_and_forged_manifest(spark):
    columns = (
        "id",
        "string(id % 2) AS tree",
        "'own' AS hash",
        "id AS slot0",
        "'old' AS leaf",
        "'a' AS `a.b`",
    )
    original_df = spark.range(20).selectExpr(*columns)
    fields = ["id", "a.b"]
    manifest = scratch_table(
        build_manifest(
            original_df, fields, group="tree", key="id", carry=["hash", "slot0", "leaf"]
        )
    )
    assert manifest.columns == [
        "id",
        "tree",
        "hash",
        "slot0",
        "leaf",
        "subroot",
        "root",
        "proof",
    ]
    ((root, passthrough_value),) = set(collect_sorted(manifest, "root", "hash"))

    modified_df = (
        spark.range(21)
        .selectExpr(*columns)
        .withColumn("a.b", expr("IF(id = 3, 'A', 'a')"))
    )
    audited_df = audit_rows(modified_df, manifest, root, fields)
    assert audited_df.columns == [*original_df.columns, "verified"]
    assert collect_sorted(audited_df.filter("NOT verified"), "id") == [(3,), (20,)]

    forged_manifest = scratch_table(
        build_manifest(modified_df.filter("id < 20"), fields, group="tree", key="id")
    )
    assert (
        audit_rows(modified_df, forged_manifest, root, fields)
        .filter("verified")
        .isEmpty()
    )
    assert collect_sorted(
        forged_manifest.select("tree", "subroot").intersect(
            manifest.select("tree", "subroot")
        ),
        "tree",
    ) == [("0",)]


def test_skewed_input_is_balanced_across_partitions_without_python_udfs(
    spark, as_if_large
):
    skewed_df = spark.range(0, 5_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "'en' AS lang", "'a' AS text"
    )
    manifest = build_manifest(skewed_df, ["doc_id", "text"])
    assert not re.search("Python|Arrow|Window|Cartesian", plan_of(manifest))
    partition_sizes = [
        count
        for _, count in collect_sorted(manifest.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 5_000 and max(partition_sizes) < 1_000


def test_diff_reports_removed_duplicated_changed_and_added_rows(spark):
    schema = "doc_id long, lang string, text string, leaf string"
    fields = ("doc_id", "text")
    base_row = (1, "en", "kept", "x")
    duplicate_row = (2, None, None, "x")
    null_id_row = (None, "de", "", None)
    original_df = spark.createDataFrame(
        [base_row, duplicate_row, duplicate_row, null_id_row, (3, "en", "old", "x")],
        schema,
    )
    manifest = build_manifest(original_df, fields)

    def collect_diff(df) -> Counter:
        return Counter(
            map(
                tuple,
                diff_against_manifest(df, manifest, fields).drop("leaf").collect(),
            )
        )

    assert not collect_diff(original_df)
    modified_df = spark.createDataFrame(
        [
            base_row,
            base_row,
            duplicate_row,
            (3, "en", "new", "x"),
            (4, "en", "added", "x"),
        ],
        schema,
    )
    assert collect_diff(modified_df) == Counter(
        [(1, 1, 2), (2, 2, 1), (None, 1, 0), (3, 1, 0), (3, 0, 1), (4, 0, 1)]
    )
    assert collect_diff(original_df.limit(0)) == Counter(
        [(1, 1, 0), (2, 2, 0), (None, 1, 0), (3, 1, 0)]
    )
