"""Helpers for building test tables and comparing results with each other and with the reference SQL."""

import atexit
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlink.queries.catalog import load_sql_steps
from spendlink.schemas import SOURCE_TABLES
from tests import brute_force

# Low thresholds force small inputs through the code paths for tables that are too large to broadcast.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spendlink.hot_key_rows": "20",
    "spendlink.pairs_per_task": "30",
    "spendlink.unscreened_companies": "0",
}


def create_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (x is None, round(x, 5) if isinstance(x, float) else x) for x in row
        ],
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def assert_df_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    actual, expected = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [getattr(t, "value_type", t) for t in actual.schema.types] == [
        getattr(t, "value_type", t) for t in expected.schema.types
    ]
    mismatches = [
        (a, b)
        for a, b in zip(collect_sorted(actual), collect_sorted(expected))
        if a != b and not _is_close(a, b)
    ]
    assert not mismatches[:3], f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


class SqlModel:
    """Runs the reference SQL in DuckDB over a folder of source tables, materializing each relation at most once."""

    def __init__(self, folder: str):
        self._database = duckdb.connect(config={"threads": 1})
        score = brute_force.spelling_score
        self._database.create_function(
            "spelling_score", lambda a, b: score(a, b), [str, str], float
        )
        for name in SOURCE_TABLES:
            self._database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def define(self, name: str, query: str) -> None:
        """Override a relation's definition. Must be called before anything that depends on it is evaluated."""
        self._database.execute(f"CREATE TABLE {name} AS {query}")

    def table(self, name: str, query: str = "SELECT * FROM {}") -> pa.Table:
        for step, sql in load_sql_steps(name).items():
            self._database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{sql}")
        return self._database.sql(query.format(name)).to_arrow_table()


get_sql_model = cache(SqlModel)
atexit.register(get_sql_model.cache_clear)


def build_refresh_model(folder: str) -> SqlModel:
    """Build a model whose marts are derived from the matched transactions, as in a full refresh."""
    model = SqlModel(folder)
    model.table("match_transactions")
    model.define(
        "enrich_transactions",
        """SELECT t.*, t.region AS transaction_region, account_owner, acv, tenure_months,
                  if(crm_id IS NULL, 'Unmanaged', 'Managed') AS ownership_status
           FROM match_transactions t LEFT JOIN clean_accounts a ON a.id = crm_id AND upper(a.market) = t.market""",
    )
    return model


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def broadcast_threshold(spark: SparkSession, max_bytes: int):
    """Temporarily configure Spark to shuffle tables larger than ``max_bytes`` but broadcast their key filters."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spendlink.broadcast_bytes": str(max_bytes),
    }
    return session_settings(spark, thresholds)


@contextmanager
def failing_call(
    owner: object, name: str, number: int = 1, after_running: bool = False
):
    """Simulate a crash on the ``number``-th call to a function, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after_running:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def sides(
    spark: SparkSession, merchants: Iterable[str], companies: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Create merchant and company DataFrames for a single market."""
    return (
        create_df(
            spark,
            "market string, merchant_name string",
            [("M", name) for name in merchants],
        ),
        create_df(
            spark,
            "market string, company_name string, crm_id string",
            [("M", c, f"id {c}") for c in companies],
        ),
    )
