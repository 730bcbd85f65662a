"""Ad hoc and saved dashboard filters."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from spendlink.functions.expressions import aliased_columns
from spendlink.operators.joins import BucketJoinSide, bucket_join

# Maps legacy ownership labels in older data and saved views to the current labels.
LEGACY_OWNERSHIP_LABELS = {"Owned": "Managed", "Unowned": "Unmanaged"}

# The lifecycle columns that a saved view can filter on, from most to least selective.
VIEW_FIELDS = (
    "merchant_name",
    "account_owner",
    "merchant_category",
    "merchant_status",
    "ownership_status",
)

Ranges = Mapping[str, tuple[Any, Any]]


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows that are null in any of ``columns``."""
    return df.dropna(subset=list(columns)) if columns else df


def filter_dimensions(
    df: DataFrame,
    allowed_values: Mapping[str, Collection | DataFrame | None] | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Keep the rows whose values are in ``allowed_values`` and within the inclusive ``ranges``.

    Include ``None`` in a list to match nulls. A long list can be passed as a single-column DataFrame. Passing ``None``
    instead of a list or a range bound disables that constraint.
    """
    for column, allowed in (allowed_values or {}).items():
        if isinstance(allowed, DataFrame):
            df = df.join(
                allowed.toDF("allowed_value"),
                col(column).eqNullSafe(col("allowed_value")),
                "semi",
            )
        elif allowed is not None:
            is_allowed = col(column).isin(
                [value for value in allowed if value is not None]
            )
            df = df.filter(
                is_allowed | isnull(column) if None in allowed else is_allowed
            )
    for column, (low, high) in (ranges or {}).items():
        if low is not None:
            df = df.filter(col(column) >= low)
        if high is not None:
            df = df.filter(col(column) <= high)
    return df


def filter_measures(
    report: DataFrame, non_null: Sequence[str] = (), ranges: Ranges | None = None
) -> DataFrame:
    """Keep the rows of an aggregated report whose measures are non-null and within the inclusive ``ranges``."""
    return filter_dimensions(drop_null_rows(report, non_null), ranges=ranges)


def relabel_ownership(df: DataFrame, column: str = "ownership_status") -> DataFrame:
    """Replace legacy ownership labels with the current ones."""
    return df.replace(LEGACY_OWNERSHIP_LABELS, subset=[column])


def _build_view_join_keys(saved_filters: DataFrame) -> DataFrame:
    """Return one row per selected value of each view's most selective field, with its low-cardinality filters."""
    relabel_cases = " ".join(
        f"WHEN field_value = '{old}' THEN '{new}'"
        for old, new in LEGACY_OWNERSHIP_LABELS.items()
    )
    value_expr = f"CASE WHEN field_name != 'ownership_status' THEN field_value {relabel_cases} ELSE field_value END"
    index_cases = " ".join(
        f"WHEN '{field}' THEN {index}" for index, field in enumerate(VIEW_FIELDS)
    )
    # Map fields that no longer exist to one sentinel field whose null value matches every merchant.
    sentinel_index = len(VIEW_FIELDS)
    selections = (
        saved_filters.withColumn(
            "field", expr(f"CASE field_name {index_cases} ELSE {sentinel_index} END")
        )
        .selectExpr(
            "view_name",
            f"struct(field, IF(field = {sentinel_index}, NULL, {value_expr}) AS value) AS tick",
        )
        .distinct()
    )
    views = selections.groupBy("view_name").agg(
        *aliased_columns(
            anchor="min(tick.field)",
            checked=f"collect_set(tick) FILTER (WHERE tick.field NOT IN (0, {sentinel_index}))",
        )
    )
    return (
        selections.join(views, "view_name").filter("tick.field = anchor").drop("anchor")
    )


def saved_view_totals(lifecycle: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Return the merchant count, domain count and total spend per saved view, dropping views with null spend.

    A merchant matches a view if every filtered field has one of the selected values; fields that no longer exist are
    ignored. Each view's most selective field is used as the join key to limit the candidate pairs.
    """
    field_structs = [
        f"struct({i} AS field, {column} AS value)"
        for i, column in enumerate([*VIEW_FIELDS, "string(NULL)"])
    ]

    def explode_join_keys(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*", f"explode(array({', '.join(field_structs)})) AS own_tick"
        )
        return exploded.selectExpr("*", "xxhash64(own_tick) AS bucket")

    view_side = BucketJoinSide(
        _build_view_join_keys(saved_filters),
        lambda df: df.selectExpr("*", "xxhash64(tick) AS bucket"),
    )
    matched_field_count = " + ".join(
        f"int(array_contains(checked, {field_struct}))"
        for field_struct in field_structs[1:-1]
    )
    join_condition = expr(
        f"own_tick = tick AND {matched_field_count} = size(array_distinct(checked.field))"
    )
    aggregations = aliased_columns(
        merchants="count(*)",
        domains="count(DISTINCT merchant_domain)",
        total_lifetime_spend="sum(total_lifetime_spend)",
    )
    matches = bucket_join(
        BucketJoinSide(lifecycle, explode_join_keys), view_side, join_condition
    )
    return drop_null_rows(
        matches.groupBy("view_name").agg(*aggregations), ["total_lifetime_spend"]
    )
