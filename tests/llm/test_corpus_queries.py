"""Tests for the corpus queries and pipeline: SQL equivalence, empty tables and conflicting column names."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from spendlink.llm import __main__ as command_line
from spendlink.llm import queries
from spendlink.llm.documents import SCHEMAS, read_corpus_table, get_tokenizer_path
from spendlink.llm.license_scan import scan_licenses
from spendlink.llm.quality_classifier import classify_quality
from spendlink.llm.token_counts import count_tokens
from spendlink.llm.url_lists import ENTRY_SCHEMA, evaluate_captures
from spendlink.session import ARROW_BATCH_CONFIG_KEY
from spendlink.sources.checkpoints import scratch_table
from tests.helpers import (
    assert_df_equal,
    broadcast_threshold,
    create_df,
    plan_of,
    collect_sorted,
    session_settings,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.benchmark_leaks: queries.BENCHMARK_LEAKS_SQL,
    queries.infilling_examples: queries.INFILLING_EXAMPLES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.packed_documents,
    queries.token_counts,
    queries.quality_verdicts,
    queries.license_matches,
    queries.stored_tokens,
    queries.document_proofs,
    corpus_pipeline.run,
]
INTERNAL_COLUMN_NAMES = "key KEY_ found document node host kept parts n words lines removed_lines length score n_tokens a.b"


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in INTERNAL_COLUMN_NAMES.split())
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(
                str(data_dir / "sf0.01" / f"{table}.parquet")
            ).create_view(table)
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert len(expected) > 0
    assert_df_equal(query(spark, str(data_dir / "sf0.01")), expected)


def test_cli_writes_query_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        [
            "token_counts",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "counts")).where("n_tokens > 0").count()
        == 200
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table, schema in SCHEMAS.items():
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{table}.parquet"))
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).toArrow(),
            [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL],
        )
        assert all(
            len(result) == 0 and result.column_names[0] in ("doc_id", "page_id")
            for result in results
        )


def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, data_dir, monkeypatch
):
    plans = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    entries_df = create_df(
        spark, ENTRY_SCHEMA, [("spam", "a.test", "block", None, None)]
    )
    corpus_dir = str(data_dir / "sf0.001")
    results = [
        queries.deduplicated_lines(spark, corpus_dir),
        queries.benchmark_leaks(spark, corpus_dir),
    ]
    results.append(
        evaluate_captures(
            create_df(spark, "url string, fetched_at timestamp", [("a.test", None)]),
            entries_df,
        )
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, *map(plan_of, results)]),
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_output_is_unchanged_above_broadcast_threshold(spark, data_dir, stage):
    corpus_dir = str(data_dir / "sf0.01")
    docs = read_corpus_table(spark, corpus_dir, "documents")
    expected = stage(spark, docs, corpus_dir).toArrow()
    with broadcast_threshold(spark, 300):
        filtered_df = stage(spark, docs, corpus_dir)
        assert "filter_word" in plan_of(filtered_df)
        assert_df_equal(filtered_df, expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_null_and_blank_texts(spark, data_dir, name, stage):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " \n\n\n\n"),
        (4, " \n\n\n\n"),
        (None, None),
    ]
    docs = create_df(
        spark,
        SCHEMAS["documents"],
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    result_df = stage(spark, docs, str(data_dir / "sf0.001"))
    if name == "packing":
        assert collect_sorted(result_df, "doc_id", "piece", "sequence_id") == [
            (doc_id, 0, 0) for doc_id, _ in rows
        ]
    else:
        assert_df_equal(result_df, docs.limit(0) if name == "quality_rules" else docs)


def test_operator_does_not_modify_session_config(spark):
    with session_settings(spark, {ARROW_BATCH_CONFIG_KEY: "1m"}):
        spark.conf.unset(ARROW_BATCH_CONFIG_KEY)
        scan_licenses(documents(spark, []))
        assert spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None


def test_extra_columns_do_not_affect_results(spark):
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, "All rights reserved."]))
    labels = create_df(spark, "doc_id long, label int", [(4, 0), (9, 1)])
    token_counter = partial(
        count_tokens, model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    for operator in (
        scan_licenses,
        token_counter,
        partial(classify_quality, labels=labels),
    ):
        assert_df_equal(operator(add_conflicting_columns(docs)), operator(docs))


def test_each_stage_takes_effect_and_preserves_extra_columns(spark, tmp_path):
    rng = random.Random(19)
    clean_text, shared_text, unique_text, benchmark_text, long_text = (
        " ".join(generate_words(rng, size)) for size in (200, 60, 30, 20, 100_000)
    )
    texts = {
        20: clean_text,
        21: clean_text,
        22: f"{clean_text} and a little more",
        23: f"{shared_text}\n{unique_text}",
        24: f"a line of its own\n{shared_text}",
        25: f"{unique_text[::-1]} {benchmark_text}",
        None: long_text,
    }
    rows = [*enumerate(EDGE_CASE_TEXTS), *texts.items(), (20, clean_text)]
    doc_rows = [
        (n, text, None, rng.choice([None, f"host{n}"]), text and len(text) or None)
        for n, text in rows
    ]
    doc_rows += [
        (n, " ".join(generate_words(rng, 25)), "en", f"host{n}", None)
        for n in range(100, 140)
    ]
    create_df(spark, SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs, ids_by_stage = (
        add_conflicting_columns(create_df(spark, SCHEMAS["documents"], doc_rows)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        previous_docs, docs = docs, scratch_table(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.dtypes == previous_docs.dtypes
        assert docs.where("doc_id >= 100").count() == 40
        ids_by_stage.append(
            [
                n
                for (n,) in collect_sorted(
                    docs.where("doc_id IS NULL OR doc_id < 100"), "doc_id"
                )
            ]
        )
    assert ids_by_stage[:4] == [
        [20, 20, 21, 22, 23, 24, 25, None],
        [20, 20, 22, 23, 24, 25, None],
        [20, 23, 24, 25, None],
        [20, 23, 24, None],
    ]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3])
    assert collect_sorted(previous_docs.where("doc_id = 24"), "text", "n_chars") == [
        ("a line of its own", 17)
    ]
    assert set(collect_sorted(previous_docs, *INTERNAL_COLUMN_NAMES.split())) == {
        ("own",) * len(INTERNAL_COLUMN_NAMES.split())
    }
