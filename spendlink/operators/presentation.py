"""Prepare marts and reports for the reporting tool: sort, add row numbers, union and unpivot."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.operators.marts import MERCHANT_KEYS, PERFORMANCE_KEYS
from spendlink.operators.ordering import with_global_row_number
from spendlink.session import map_concurrently

# Sort keys per mart, as (descending columns, ascending columns). The conversion lift mart is unsorted.
_MART_ORDER = {
    "owner_performance": ((), PERFORMANCE_KEYS),
    "ownership_penetration": (
        ("transaction_month", "managed_penetration_rate"),
        ("merchant_category", "transaction_region"),
    ),
    "merchant_lifecycle": (("total_lifetime_spend",), MERCHANT_KEYS),
}
SORTED_MARTS = tuple(_MART_ORDER)


def _mart_sort_order(name: str) -> list[Column]:
    descending, ascending = _MART_ORDER[name]
    return [*map(desc_nulls_first, descending), *map(asc_nulls_last, ascending)]


def order_mart(mart: DataFrame, name: str) -> DataFrame:
    """Sort a mart for display, treating null as the largest value."""
    return mart.orderBy(*_mart_sort_order(name)) if name in _MART_ORDER else mart


def number_mart_rows(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys, spend and display position of every row in the three sorted marts."""

    def add_row_numbers(name: str) -> DataFrame:
        mart = marts[name]
        keys = [
            column
            for column in (*PERFORMANCE_KEYS, *MERCHANT_KEYS)
            if column in mart.columns
        ]
        spend_col = (
            "total_spend" if "total_spend" in mart.columns else "total_lifetime_spend"
        )
        select_exprs = dict.fromkeys(
            [*keys, *_MART_ORDER[name][0], f"{spend_col} AS spend"]
        )
        return with_global_row_number(
            mart.selectExpr(*select_exprs), _mart_sort_order(name)
        )

    numbered_marts = map_concurrently(
        marts[SORTED_MARTS[0]].sparkSession, add_row_numbers, SORTED_MARTS
    )
    return stack(numbered_marts, "mart").select(
        "mart", "position", *PERFORMANCE_KEYS, *MERCHANT_KEYS, "spend"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Combine DataFrames with ``union_all``, prepending a ``source_col`` column that names each row's source."""
    return union_all(
        df.selectExpr(f"{text_literal(name)} AS {source_col}", "*")
        for name, df in dfs.items()
    )


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one sparse table. Two populate ``total_spend``, so filter on ``table_name`` to sum it."""
    return stack(marts, "table_name")


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(dfs)
    return unioned.agg(
        *aliased_columns(
            **{column: f"max({quoted(column)})" for column in unioned.columns}
        )
    )


def unpivot_measures(
    report: DataFrame, id_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one ``measure_name`` and ``measure_value`` row per measure. ``measures`` maps columns to labels."""
    labeled_cols = [col(column).alias(label) for column, label in measures.items()]
    return report.unpivot(list(id_cols), labeled_cols, "measure_name", "measure_value")
