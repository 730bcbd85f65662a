"""Sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from spendlink.operators import sketches
from spendlink.queries import merchants
from tests.helpers import collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def test_quantiles_return_observed_values_beyond_double_precision(spark):
    amount = 2**53 + 1
    df = spark.range(3).selectExpr(
        "'a' AS merchant_category", "'b' AS ownership_status", f"{amount} AS spend"
    )
    assert collect_sorted(sketches.spend_quantiles(df)) == [
        ("a", "b", 3, amount, amount, amount)
    ]


def assert_frequent_estimates(estimates: list[tuple], domains: pd.Series) -> None:
    counts = domains.value_counts()
    total = len(domains)
    assert set(counts[counts >= 0.001 * total].index) <= {
        domain for domain, _, _ in estimates
    }
    for domain, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[domain] >= 0.0005 * total
        assert abs(estimate - counts[domain]) <= 0.0005 * total


def test_finds_frequent_domains_when_cardinality_exceeds_sketch_capacity(spark):
    domain_expr = "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN -int(sqrt(pmod(hash(id), 250000))) ELSE id END)"
    df = spark.range(0, 900_000, 1, 5).selectExpr(
        f"{domain_expr} AS merchant_domain", "'Unmanaged' AS ownership_status"
    )
    assert_frequent_estimates(
        collect_sorted(sketches.frequent_unmanaged_domains(df)),
        df.toPandas().merchant_domain,
    )
