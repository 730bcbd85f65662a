"""Lossless schema evolution: add columns and widen types to fit incoming data.

Spark's Parquet reader applies all of these changes to existing files on read, so no files need to be rewritten.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StructField,
    StructType,
)

# Integral types from narrowest to widest, mapped to the decimal precision needed to read them from Parquet.
_INTEGRAL_PRECISION = {
    ByteType(): 10,
    ShortType(): 10,
    IntegerType(): 10,
    LongType(): 20,
}
_DOUBLE_COMPATIBLE_TYPES = {
    ByteType(),
    ShortType(),
    IntegerType(),
    FloatType(),
    DoubleType(),
}
_MAX_DECIMAL_PRECISION = 38


class TypeConflict(NamedTuple):
    column_name: str
    stored_type: str
    offered_type: str


class LossyChange(ValueError):
    """Raised when the stored and incoming types of one or more columns have no lossless common type."""

    def __init__(self, conflicts: Sequence[TypeConflict]):
        details = "; ".join(
            f"{column} is stored as {old} and offered as {new}"
            for column, old, new in conflicts
        )
        super().__init__(f"No type holds both exactly: {details}")
        self.conflicts = list(conflicts)


def get_untyped_columns(schema: StructType) -> list[str]:
    """Return the names of ``NullType`` columns. They are omitted from data files, so they can take any type later."""
    return [field.name for field in schema if field.dataType == NullType()]


def widen_schema(stored: StructType, incoming: StructType) -> StructType:
    """Widen the stored columns with ``find_wider_type`` and append new ones, matching by case-insensitive name.

    Stored ``NullType`` columns take the incoming type.
    """
    return _merge_schemas(stored, incoming, get_untyped_columns(stored))


def _merge_schemas(
    stored: StructType, incoming: StructType, untyped_columns: Sequence[str] = ()
) -> StructType:
    fields = {field.name.lower(): field for field in stored}
    conflicts = []
    for field in incoming:
        existing = fields.get(field.name.lower(), field)
        merged_type = (
            field.dataType
            if existing.name in untyped_columns
            else find_wider_type(existing.dataType, field.dataType)
        )
        if merged_type is None:
            conflicts.append(
                TypeConflict(
                    existing.name,
                    existing.dataType.simpleString(),
                    field.dataType.simpleString(),
                )
            )
        else:
            fields[field.name.lower()] = StructField(
                existing.name, merged_type, metadata=existing.metadata
            )
    if conflicts:
        raise LossyChange(conflicts)
    return StructType(list(fields.values())).toNullable()


def find_wider_type(stored: DataType, incoming: DataType) -> DataType | None:
    """Return the narrowest lossless common type, or None if there is none (e.g. for ``bigint`` and ``double``)."""
    match stored, incoming:
        case _ if incoming in (stored, NullType()):
            return stored
        case IntegralType(), IntegralType():
            return max(stored, incoming, key=list(_INTEGRAL_PRECISION).index)
        case IntegralType() | DecimalType(), IntegralType() | DecimalType():
            int_digits, scale = map(
                max,
                _get_integer_digits_and_scale(stored),
                _get_integer_digits_and_scale(incoming),
            )
            return (
                DecimalType(int_digits + scale, scale)
                if int_digits + scale <= _MAX_DECIMAL_PRECISION
                else None
            )
        case NumericType(), NumericType() if {
            stored,
            incoming,
        } <= _DOUBLE_COMPATIBLE_TYPES:
            return DoubleType()
        case ArrayType(), ArrayType():
            element_type = find_wider_type(stored.elementType, incoming.elementType)
            return None if element_type is None else ArrayType(element_type)
        case MapType(), MapType() if stored.keyType == incoming.keyType:
            value_type = find_wider_type(stored.valueType, incoming.valueType)
            return None if value_type is None else MapType(stored.keyType, value_type)
        case StructType(), StructType():
            try:
                return _merge_schemas(stored, incoming)
            except LossyChange:
                return None
    return None


def _get_integer_digits_and_scale(dtype: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point for a type."""
    return (
        (dtype.precision - dtype.scale, dtype.scale)
        if isinstance(dtype, DecimalType)
        else (_INTEGRAL_PRECISION[dtype], 0)
    )
