"""Clean and deduplicate a raw CRM export into one keyed record per company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.schemas import ACCOUNT_COLUMNS


def completeness_expr(columns: Sequence[str] = ACCOUNT_COLUMNS) -> str:
    """Return a SQL expression that counts a record's non-null values. Empty strings count as values."""
    return (
        "("
        + " + ".join(f"int({quoted(column)} IS NOT NULL)" for column in columns)
        + ")"
    )


def most_complete_record_expr(columns: Sequence[str] = ACCOUNT_COLUMNS) -> str:
    """Return a SQL aggregate that selects a group's most complete record as a struct.

    Ties are broken by ``columns`` in ascending order, nulls last. As a plain ``min``, it supports partial aggregation
    before the shuffle, does not depend on row order, and works in streaming queries.
    """
    ordering = ", ".join(
        f"{quoted(column)} IS NULL, {quoted(column)}" for column in columns
    )
    return f"min(struct(-{completeness_expr(columns)}, {ordering}))"


def select_business_columns(
    records: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Select the business columns, dropping filler columns and the unreliable source id."""
    return records.select(*columns)


def with_completeness_score(
    records: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Add ``completeness``, the number of non-null values among ``columns``."""
    return records.withColumn("completeness", expr(completeness_expr(columns)))


def deduplicate_by_completeness(
    records: DataFrame,
    columns: Sequence[str] = ACCOUNT_COLUMNS,
    keys: Sequence[str] = ("company_name",),
) -> DataFrame:
    """Keep ``columns`` of the most complete record per key. Keys must match exactly and records are never merged."""
    best = records.groupBy(*keys).agg(
        *aliased_columns(best=most_complete_record_expr(columns))
    )
    return best.selectExpr(
        *(
            quoted(column) if column in keys else f"best.{quoted(column)}"
            for column in columns
        )
    )


def with_surrogate_key(
    records: DataFrame,
    columns: Sequence[str] = ("company_name", "market"),
    length: int = 16,
    sep: str = "",
) -> DataFrame:
    """Prepend an ``id`` column: the truncated SHA-256 hex digest of the raw ``columns``, or null if any is null.

    Without a separator, ``ab`` in market ``c`` collides with ``a`` in market ``bc``. This remains the default so that
    existing ids stay valid; ``audits.account_key_conflicts`` reports the collisions.
    """
    concat_expr = f" || {text_literal(sep)} || ".join(
        f"string({quoted(column)})" for column in columns
    )
    return records.drop("id").selectExpr(
        f"left(sha2({concat_expr}, 256), {length}) AS id", "*"
    )


def clean_accounts(
    raw: DataFrame, keys: Sequence[str] = ("company_name",)
) -> DataFrame:
    """Return one keyed account per company name. Add ``market`` to ``keys`` to deduplicate within each market."""
    return with_surrogate_key(
        deduplicate_by_completeness(select_business_columns(raw), keys=keys)
    )
