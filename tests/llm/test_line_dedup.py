"""Tests that winnowing-based line deduplication removes the same lines as a brute-force comparison of all runs."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from spendlink.llm import queries
from spendlink.llm.line_dedup import fingerprints, remove_repeated_runs
from spendlink.operators.joins import Size
from tests.helpers import collect_sorted, session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, WORD_PATTERN, documents, generate_words


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_words: int, longest_run: int = 1_000
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = []
        for line in [] if text is None else text.split("\n"):
            if lines and not WORD_PATTERN.search(line):
                lines[-1] += "\n" + line
            else:
                lines.append(line)
        stripped_lines = [line.strip(" \t\n\x0b\x0c\r") for line in lines]
        word_counts = [len(WORD_PATTERN.findall(line)) for line in lines]
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, min(start + longest_run, len(lines)) + 1):
                run = tuple(stripped_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(word_counts[start:end]) >= min_words
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results.append(
            (doc_id, None if text is None else deduped_text, len(removed_indices))
        )
    return results


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(3, 50), (4, 9), (6, 1_000), (1, 50)]
)
def test_line_dedup_matches_brute_force(spark, as_if_large, min_lines, min_words):
    # Use few distinct lines so that every fingerprint appears in many different contexts.
    rng = random.Random(min_lines)
    lines = [" ".join(generate_words(rng, size)) for size in (1, 1, 2, 3, 5, 30)] + [
        "",
        " \t",
    ]
    texts = [
        "\n".join(rng.choice(lines) + rng.choice(["", "", "\r"]) for _ in range(n % 25))
        for n in range(120)
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    deduped_df = remove_repeated_runs(documents(spark, rows), min_lines, min_words)
    assert collect_sorted(deduped_df) == brute_force_line_dedup(
        rows, min_lines, min_words
    )


def test_line_dedup_matches_brute_force_on_sample_documents(spark, data_dir):
    rows = (
        pd.read_parquet(
            data_dir / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
        )
        .to_numpy()
        .tolist()
    )
    expected = brute_force_line_dedup(rows, 3, 50, longest_run=6)
    assert 0 < sum(removed > 0 for *_, removed in expected) < len(rows) / 2
    assert (
        collect_sorted(queries.deduplicated_lines(spark, str(data_dir / "sf0.01")))
        == expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "x\na\n\nb\nc\ny"),
        (3, "p\nq\nr"),
        (None, "p\nq\nr"),
    ]
    expected = [
        (1, "a\nb\nc", 0),
        (1, "a\nb\nc", 0),
        (2, "x\ny", 3),
        (3, "", 3),
        (None, "p\nq\nr", 0),
    ]
    assert collect_sorted(remove_repeated_runs(documents(spark, rows))) == expected


def test_long_document_is_winnowed_and_fully_deduplicated(spark):
    lines = [f"line {n}" for n in range(40_000)]
    docs = documents(
        spark, [(1, "\n".join(lines)), (2, "\n".join(["own", *lines[5:], "end"]))]
    )
    assert fingerprints(docs, 3, 50).count() < 0.55 * 2 * len(lines)
    assert collect_sorted(remove_repeated_runs(docs))[1] == (
        2,
        "own\nend",
        len(lines) - 5,
    )


def test_respects_broadcast_threshold_for_small_file_with_many_lines(
    spark, tmp_path, monkeypatch
):
    texts = ["\n".join(map(str, range(n, n + 500))) for n in range(0, 10_000, 500)] * 2
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    max_bytes = 300_000
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    with session_settings(spark, {"spendlink.broadcast_bytes": str(max_bytes)}):
        deduped_df = remove_repeated_runs(spark.read.parquet(str(tmp_path / "docs")))
    assert collect_sorted(deduped_df, "removed_lines") == [(0,)] * 20 + [(500,)] * 20
    assert max(Size.of(df).bytes for df in broadcast_dfs) <= max_bytes
