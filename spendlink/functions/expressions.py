"""General helpers for writing Spark SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if either is null or the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def safe_ratio(part: str, total: str) -> str:
    """Return ``part / total`` if the total is positive, otherwise 0. Refunds can push the result outside [0, 1]."""
    return f"IF({total} > 0, double({part}) / double({total}), 0D)"
