"""Ranking and row numbering that avoid shuffling an entire table or skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    desc,
    desc_nulls_last,
    expr,
    lag,
    lead,
    struct,
)

from spendlink.functions.expressions import quoted, text_literal, unique_column_name
from spendlink.sources.checkpoints import checkpoint_with_metrics

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit before and after the shuffle (``WindowGroupLimit``), so each input partition shuffles at
    most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{quoted(rank_col)} <= {k}")


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "place_in_group").drop(
        "place_in_group"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort a DataFrame of any size and add consecutive row numbers starting at 1.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions. The
    sorted data is checkpointed first, so a task retry cannot produce different partition boundaries.
    """
    partition_col = unique_column_name(df, "range_no")
    index_col = unique_column_name(df, "row_in_range")
    sorted_df, metrics = checkpoint_with_metrics(
        df.orderBy(*order_by).selectExpr(
            "*",
            f"spark_partition_id() AS {partition_col}",
            f"{ROW_IN_PARTITION} AS {index_col}",
        ),
        last=f"coalesce(max({partition_col}), 0)",
    )
    row_counts = (
        dict(sorted_df.groupBy(partition_col).count().collect())
        if metrics["last"]
        else {}
    )
    offsets = accumulate(
        (row_counts.get(partition_id, 0) for partition_id in range(metrics["last"])),
        initial=1,
    )
    return sorted_df.selectExpr(
        *map(quoted, df.columns),
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_col}] + {index_col} AS {quoted(output_col)}",
    )


def with_adjacent_value(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    output_col: str,
    later: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the key's previous row, or its next row if ``later``. Timestamps must be unique per key.

    This is a ``lag`` or ``lead`` for skewed keys too large for one task. The first window is partitioned by key and
    hour, and only the first and last row of each hour share a window partition with the key's other hours.
    """
    sort_order = desc(time_col) if later else asc(time_col)
    hourly_window = Window.partitionBy(key_col, "hour_no").orderBy(sort_order)
    boundary_window = Window.partitionBy(key_col, "inner_hour_no").orderBy(sort_order)
    return (
        df.withColumn(
            "hour_no",
            expr(
                f"unix_date(date({quoted(time_col)})) * 24L + hour({quoted(time_col)})"
            ),
        )
        .withColumns(
            {
                "near": lag(struct(value_col)).over(hourly_window),
                "follower": lead(time_col).over(hourly_window),
            }
        )
        .withColumn(
            "inner_hour_no",
            expr("IF(near IS NOT NULL AND follower IS NOT NULL, hour_no, NULL)"),
        )
        .withColumn(
            output_col,
            coalesce("near", lag(struct(value_col)).over(boundary_window))[value_col],
        )
        .drop("hour_no", "inner_hour_no", "near", "follower")
    )


def order_by_measure(df: DataFrame, dimension: str, measure: str) -> DataFrame:
    """Sort an aggregated report by the total of ``measure`` per dimension value, descending."""
    total = F.sum(measure).over(Window.partitionBy(dimension))
    totals_df = df.withColumn("member_total", total)
    return totals_df.orderBy(
        desc_nulls_last("member_total"), asc_nulls_last(dimension)
    ).drop("member_total")


def label_position_expr(column: str, labels: Sequence[str]) -> str:
    """Return a SQL expression for a value's 1-based position in ``labels``, or null if it is not listed."""
    return f"int(nullif(array_position(array({', '.join(map(text_literal, labels))}), {quoted(column)}), 0))"


def order_by_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort by a fixed list of labels, with unlisted values last."""
    return df.orderBy(expr(label_position_expr(column, labels)).asc_nulls_last())
