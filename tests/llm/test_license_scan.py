"""Tests for license detection, match spans and optimality of the banded alignment within its band."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlink.llm import queries
from spendlink.llm.license_scan import LicenseScanner, align_in_band, scan_licenses
from spendlink.llm.license_templates import (
    NEUTRAL_WORDS,
    LicenseTemplate,
    default_templates,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)

TEMPLATES = default_templates()


def matches(*texts: str, templates=TEMPLATES, min_coverage: float = 0.7) -> list[tuple]:
    return sorted(
        zip(*LicenseScanner(templates, min_coverage, 24).scan(pa.array(texts)))
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 3), min_size=2, max_size=40), st.integers(1, 20))
def test_banded_alignment_matches_reference_recurrence(symbols, length):
    length = min(length, len(symbols) // 2)
    template = symbols[:length]
    window = symbols[length:]
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + len(window) - length + 1):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if word == window[j] else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    score, positions = align_in_band(np.array(template), np.array(window))
    remaining = iter(template)
    assert score == max(scores.values()) <= 2 * len(positions)
    assert positions == sorted(set(positions)) and all(
        window[position] in remaining for position in positions
    )


def test_each_template_matches_only_itself():
    filler = " ".join(generate_words(random.Random(15), 40))
    actual = matches(
        *(f"{filler}\n{template.text}\n{filler}" for template in TEMPLATES)
    )
    assert [
        (row, template_idx, coverage)
        for row, _, template_idx, _, coverage, *_ in actual
    ] == [(template_idx, template_idx, 1.0) for template_idx in range(len(TEMPLATES))]


def test_any_six_word_excerpt_triggers_alignment():
    words = generate_words(random.Random(16), 200)
    excerpts = [" ".join(words[n : n + 6]) for n in range(len(words) - 5)]
    actual = matches(
        *excerpts,
        templates=[LicenseTemplate("made-up", " ".join(words))],
        min_coverage=0.03,
    )
    assert [(row, n_matched) for row, _, _, n_matched, *_ in actual] == [
        (n, 6) for n in range(len(excerpts))
    ]


def test_edits_reduce_coverage_and_unknown_licenses_do_not_match():
    words = apply_random_edits(
        random.Random(17), TEMPLATES[0].text.replace('"AS IS"', "“as is”").split(), 25
    )
    ((_, license_id, _, _, coverage, *_),) = matches(" * ".join(words))
    assert license_id == "MIT" and 0.8 < coverage < 1
    assert (
        matches(
            " ".join(words[:60]),
            "Released under the Velmo License.",
            "CC BY-NC 9.0",
            "all rights",
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Creative Commons Attribution-NoDerivs 3.0", ["CC-BY-ND-3.0"]),
        ("Creative Commons Attribution-Share Alike 3.0", ["CC-BY-SA-3.0"]),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
            ["CC-BY-NC-ND-3.0"],
        ),
        ("Creative Commons Attribution License, version 2.5", ["CC-BY-2.5"]),
        ("under the GNU Library General Public License, version 2", ["LGPL-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3.0"]),
        ("Apache License Version 2.0, January 2004", ["Apache-2.0"]),
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("SPDX-License-Identifier: MIT AND AGPL-3.0-only", ["AGPL-3.0", "MIT"]),
        ("Licensed under CC BY-SA 2.0", ["CC-BY-SA-2.0"]),
        # These two licenses are fictional. A notice with an unknown restriction must not match the base license.
        ("Creative Commons Attribution-NoTraining 4.0", []),
        ("under the GNU Velmo General Public License, version 3", []),
    ],
)
def test_notice_matches_exact_license_not_more_permissive_variant(text, licenses):
    assert [license_id for _, license_id, *_ in matches(text)] == licenses


def test_ties_are_broken_by_template_order():
    templates = [LicenseTemplate(name, "one two three four") for name in ("z", "a")]
    assert [
        match[1:3] for match in matches("one two three four", templates=templates)
    ] == [("z", 0)]


def reference_alignment(
    template: list[str], text: list[str | None]
) -> tuple[int, list[int]]:
    """Return the score and matched positions of the best unbanded local alignment (Smith-Waterman)."""
    best, prev_row = (0, []), [(0, [])] * (len(text) + 1)
    for word in template:
        row = [(0, [])]
        for j, text_word in enumerate(text):
            score, positions = prev_row[j]
            diagonal = (
                (score + 2, [*positions, j])
                if word == text_word
                else (score - 1, positions)
            )
            gap_options = [
                (score - 1, positions) for score, positions in (prev_row[j + 1], row[j])
            ]
            row.append(
                max((0, []), diagonal, *gap_options, key=lambda option: option[0])
            )
        best, prev_row = max(best, *row, key=lambda option: option[0]), row
    return best


def reference_matches(text: str) -> list[tuple]:
    """Find licenses without an index by aligning every template that shares enough words with the text."""

    def tokenize(phrase: str) -> list[str]:
        return re.findall(r"[^\W_]+", phrase.lower())

    def join_significant_words(phrase: list) -> str:
        return "".join(
            f"({word})" for word in phrase if word not in NEUTRAL_WORDS.split()
        )

    candidates = []
    spans = [word.span() for word in re.finditer(r"[^\W_]+", text)]
    for template_idx, template in enumerate(TEMPLATES):
        template_words, key_phrases, remaining = (
            tokenize(template.text),
            list(map(tokenize, template.key_phrases)),
            tokenize(text),
        )
        while all(set(phrase) <= set(remaining) for phrase in key_phrases) and sum(
            word in remaining for word in template_words
        ) >= 0.7 * len(template_words):
            score, positions = reference_alignment(template_words, remaining)
            matched, span_text = {
                remaining[n] for n in positions
            }, join_significant_words(remaining[positions[0] : positions[-1] + 1])
            if len(positions) >= 0.7 * len(template_words) and all(
                set(phrase) <= matched and join_significant_words(phrase) in span_text
                for phrase in key_phrases
            ):
                candidates.append(
                    (
                        -score,
                        template_idx,
                        len(positions) / len(template_words),
                        spans[positions[0]][0],
                        spans[positions[-1]][1],
                    )
                )
            remaining = [
                None if n in positions else word for n, word in enumerate(remaining)
            ]
    selected = []
    for _, template_idx, coverage, start, end in sorted(candidates):
        if all(end <= other[2] or other[3] <= start for other in selected):
            selected.append((TEMPLATES[template_idx].license, coverage, start, end))
    return selected


def test_query_matches_brute_force_alignment(spark, tmp_path):
    rng, texts = random.Random(28), []
    for template in [*TEMPLATES[:20], *rng.sample(TEMPLATES[20:], 60)]:
        words = template.text.split()
        edited_words = apply_random_edits(
            rng, words, rng.randint(0, 1 + len(words) // 15)
        )
        texts.append(
            " ".join(
                [
                    *generate_words(rng, 5),
                    *edited_words,
                    *generate_words(rng, 30),
                    rng.choice(TEMPLATES[20:]).text,
                ]
            )
        )
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted(
        queries.license_matches(spark, str(tmp_path)),
        "doc_id",
        "license",
        "coverage",
        "start",
        "end",
    )
    assert actual == sorted(
        (n, *match) for n, text in enumerate(texts) for match in reference_matches(text)
    )


def test_spans_use_code_point_offsets_in_edge_case_and_long_texts(spark):
    notice = "All  RIGHTS\nreserved"
    long_text = " ".join(generate_words(random.Random(18), 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"🙂é© {notice}, {notice}."),
        *[(50, f"{long_text} CC BY-SA 4.0")] * 2,
    ]
    actual = collect_sorted(
        scan_licenses(documents(spark, rows)), "doc_id", "license", "start", "end"
    )
    reserved_matches = [
        (None, "LicenseRef-All-Rights-Reserved", start, start + len(notice))
        for start in (4, 26)
    ]
    assert (
        actual
        == [(50, "CC-BY-SA-4.0", len(long_text) + 1, len(long_text) + 13)] * 2
        + reserved_matches
    )


def test_finds_all_notices_in_sample_documents(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    notice_pattern = (
        "(?i)MIT License|Apache License|General Public License|CC BY|rights reserved"
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_counts = docs.selectExpr(
        "doc_id", f"regexp_count(text, '{notice_pattern}') n"
    )
    actual_counts = (
        queries.license_matches(spark, str(corpus_dir)).groupBy("doc_id").count()
    )
    assert (
        collect_sorted(actual_counts)
        == collect_sorted(expected_counts.filter("n > 0"))
        != []
    )


def test_rejects_templates_too_short_to_fingerprint():
    with pytest.raises(ValueError):
        matches("text", templates=[LicenseTemplate("made-up", "two words")])
