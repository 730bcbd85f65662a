"""Tests for text statistics, host-level quality rules and the quality classifier."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from spendlink.llm import queries
from spendlink.llm.host_rules import (
    REPORTED_COUNTS,
    HostPolicy,
    apply_host_rules,
    estimate_beta_prior,
    filter_by_host_rules,
)
from spendlink.llm.quality_classifier import (
    FEATURES,
    Shrinkage,
    classify_quality,
    fit_quality_model,
)
from tests.helpers import area_under_roc, assert_df_equal, create_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, WORD_PATTERN, documents, generate_words

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def reference_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_text_statistics_match_reference(spark, data_dir):
    rng = random.Random(2)
    sample = pd.read_parquet(data_dir / "sf0.01" / "documents.parquet").text.tolist()
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", "#"], [9, 3, 2, 1], k=n))
        for n in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *repetitive,
        *sample,
        " ".join(generate_words(rng, 150_000) * 2),
    ]
    result_df = apply_host_rules(
        create_df(
            spark,
            DOCS_WITH_SOURCE_SCHEMA,
            [(n, text, "h") for n, text in enumerate(texts)],
        )
    )
    expected = [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted(result_df, "doc_id", *REPORTED_COUNTS, "base_failed") == expected
    )
    assert result_df.where("kept AND base_failed").isEmpty()


def test_host_verdict_determines_which_documents_are_kept(spark, as_if_large):
    words = generate_words(random.Random(3), 40)
    # The second text is intentionally low quality. Each host maps to the number of copies of each text.
    texts = " ".join(words), "## ".join(words), "too short"
    counts_by_host = {
        "good": (298, 1, 1),
        "mixed": (70, 25, 5),
        "bad": (10, 90, 0),
        "tiny": (0, 1, 0),
        None: (1, 30, 1),
    }
    counts_by_host |= {f"usual{n}": (20 - n % 4, n % 4, 0) for n in range(200)}
    rows = [
        (n, text, host)
        for host, counts in counts_by_host.items()
        for n, text in enumerate(texts)
        for _ in range(counts[n])
    ]
    docs = create_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows)
    result = apply_host_rules(docs).toPandas().fillna({"host": "none"})
    verdicts = dict(zip(result.host, result.host_verdict))
    kept_ids_by_host = result[result.kept].groupby("host").doc_id.agg(set).to_dict()
    hosts = ["good", "mixed", "bad", "tiny", "none"]
    assert [verdicts[host] for host in hosts] == [
        "trusted",
        "screened",
        "rejected",
        "screened",
        "screened",
    ]
    assert [kept_ids_by_host.get(host) for host in hosts] == [
        {0, 1},
        {0},
        None,
        None,
        {0},
    ]
    assert filter_by_host_rules(docs).count() == result.kept.sum()


def test_smoothed_failure_rates_and_kept_rows_match_reference(spark):
    rng = random.Random(29)
    words = generate_words(random.Random(3), 40)
    policy = HostPolicy()
    # The second text is intentionally low quality.
    texts = " ".join(words), "## ".join(words), "too short"
    failure_probs = {f"host{n}": rng.betavariate(0.4, 1) for n in range(60)}
    ids_by_host = {
        host: rng.choices(range(3), [5 - 5 * p, 4 * p, p], k=rng.randint(1, 60))
        for host, p in failure_probs.items()
    }
    sizes, failures = (
        np.array(list(map(count, ids_by_host.values())))
        for count in (len, np.count_nonzero)
    )
    mean = failures.sum() / sizes.sum()
    dof = len(sizes) - 1
    chi_squared = (sizes * (failures / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    prior_strength = (sizes.sum() - (sizes**2).sum() / sizes.sum() - dof) / (
        chi_squared - dof
    ) - 1
    prior_strength = max(prior_strength, policy.weakest_prior)
    rates = dict(
        zip(ids_by_host, (failures + mean * prior_strength) / (sizes + prior_strength))
    )

    rows = [
        (text_id, texts[text_id], host)
        for host, text_ids in ids_by_host.items()
        for text_id in text_ids
    ]
    actual = collect_sorted(
        apply_host_rules(create_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows)),
        "host",
        "doc_id",
        "kept",
        "host_failure_rate",
    )
    thresholds = policy.rejected_above, policy.trusted_up_to, -1
    expected = sorted(
        (host, text_id, rates[host] <= thresholds[text_id]) for text_id, _, host in rows
    )
    assert actual == [(*row, pytest.approx(rates[row[0]])) for row in expected]
    assert {row[1:] for row in expected} == {
        (0, True),
        (0, False),
        (1, True),
        (1, False),
        (2, False),
    }


def test_estimate_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 80, 20_000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    sums = (
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (sizes**2).sum(),
        (failures**2 / sizes).sum(),
    )
    assert estimate_beta_prior(HostPolicy(), *sums) == pytest.approx(
        (0.2, 15), rel=0.05
    )


def test_host_rules_keep_high_quality_sample_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    result = (
        queries.quality_verdicts(spark, str(dataset_dir))
        .toPandas()
        .merge(pd.read_parquet(dataset_dir / "labels.parquet"))
    )
    retention_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.5


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    dataset_dir = data_dir / "sf0.1"
    labels = pd.read_parquet(dataset_dir / "labels.parquet")
    scores = queries.quality_scores(spark, str(dataset_dir)).toArrow()
    held_out = scores.to_pandas().merge(labels).query("held_out")
    assert area_under_roc(held_out.score, held_out.quality) > 0.9
    assert (held_out.predicted == held_out.quality).mean() > 0.95

    labels.loc[labels.doc_id.isin(held_out.doc_id), "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(dataset_dir / "documents.parquet")
    assert_df_equal(queries.quality_scores(spark, str(tmp_path)), scores)


def test_log_odds_equal_difference_of_gaussian_log_densities(spark):
    rng = np.random.default_rng(5)
    labels = np.arange(300) % 3 > 0
    features = (
        rng.standard_normal((300, len(FEATURES)))
        @ rng.random((len(FEATURES),) * 2)
        * (1 + labels[:, None])
    )
    train_pdf = pd.DataFrame(features, columns=list(FEATURES)).assign(
        doc_id=range(300), label=labels.astype(int)
    )
    train_df = spark.createDataFrame(train_pdf)
    model = fit_quality_model(
        train_df.drop("label"), train_df, Shrinkage(to_pooled=0.2, to_diagonal=0.3)
    )

    samples_by_class = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(features)
    log_densities = []
    for samples in samples_by_class:
        shrunk_cov = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        ) + np.diag(0.3 * np.diag(pooled_cov) + 1e-4)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(shrunk_cov, centered.T).T).sum(
            axis=1
        )
        log_densities.append(
            np.log(len(samples))
            - (mahalanobis_sq + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    actual = [
        log_odds
        for _, log_odds in collect_sorted(model.score(train_df), "doc_id", "log_odds")
    ]
    assert actual == pytest.approx(log_densities[1] - log_densities[0], abs=1e-8)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], {0.5}),
        ([(4, 1), (4, 1), (5, 1), (5, 0), (6, None), (None, 0), (7, 9)], {0.666667}),
        ([(4, 0), (9, 1)], None),
    ],
)
def test_classifier_handles_edge_case_texts_and_labels(spark, labels, scores):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, ""),
        (99, "long " * 200_000),
    ]
    result = classify_quality(
        documents(spark, rows), create_df(spark, "doc_id long, label int", labels)
    ).toPandas()
    assert len(result) == len(rows) and result.score.between(0, 1).all()
    assert result.query("doc_id in (0, 1)").score.nunique() == 1
    assert scores in (None, set(result.score.round(6)))
