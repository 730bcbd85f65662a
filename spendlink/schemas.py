"""Schema definitions for the source tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ACCOUNT_FIELDS = {
    "company_name": _TEXT,
    "region": _TEXT,
    "market": _TEXT,
    "account_owner": _TEXT,
    "status": _TEXT,
    "notes": _TEXT,
    "account_status": _TEXT,
    "acv": _LONG,
    "tenure_months": _INT,
    "last_contacted": _DATE,
}

_PURCHASE_FIELDS = {
    "txn_id": _LONG,
    "channel": _TEXT,
    "txn_date": _DATE,
    "merchant_category": _TEXT,
    "merchant_subcategory": _TEXT,
    "merchant_name": _TEXT,
    "merchant_domain": _TEXT,
    "currency": _TEXT,
    "spend": _LONG,
    "market": _TEXT,
    "region": _TEXT,
}

# Account business columns, in the order used to break ties between records.
ACCOUNT_COLUMNS = tuple(_ACCOUNT_FIELDS)

# A purchase holds the business fields; a transaction row is one ingested version of it, with a load timestamp.
PURCHASES = _build_schema(**_PURCHASE_FIELDS)
TRANSACTIONS = _build_schema(**_PURCHASE_FIELDS, loaded_at=_TIME)

RAW_ACCOUNTS = _build_schema(
    id=_LONG,
    company_name=_TEXT,
    region=_TEXT,
    junk_col_1=_TEXT,
    market=_TEXT,
    account_owner=_TEXT,
    status=_TEXT,
    junk_col_2=_TEXT,
    notes=_TEXT,
    account_status=_TEXT,
    acv=_LONG,
    junk_col_3=_TEXT,
    tenure_months=_INT,
    last_contacted=_DATE,
)
ACCOUNTS = _build_schema(id=_TEXT, **_ACCOUNT_FIELDS)
ACCOUNT_CHANGES = _build_schema(
    change_id=_LONG,
    changed_at=_TIME,
    loaded_at=_TIME,
    change_type=_TEXT,
    **_ACCOUNT_FIELDS
)

EXPORT_LINES = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
)
NAME_VECTORS = _build_schema(
    vector_id=_LONG, raw_name=_TEXT, embedding=ArrayType(FloatType())
)
MATCH_REVIEWS = _build_schema(
    review_id=_LONG,
    market=_TEXT,
    merchant_name=_TEXT,
    company_name=_TEXT,
    is_match=BooleanType(),
    reviewed_at=_TIME,
)
SAVED_FILTERS = _build_schema(view_name=_TEXT, field_name=_TEXT, field_value=_TEXT)

# Maps alternative source column names to their canonical names.
COLUMN_ALIASES = {"date": "txn_date"}

SOURCE_TABLES = {
    "merchant_transactions": TRANSACTIONS,
    "raw_crm_accounts": RAW_ACCOUNTS,
    "crm_account_changes": ACCOUNT_CHANGES,
    "crm_export_lines": EXPORT_LINES,
    "txn_export_lines": EXPORT_LINES,
    "name_vectors": NAME_VECTORS,
    "match_reviews": MATCH_REVIEWS,
    "saved_filters": SAVED_FILTERS,
}


def resolve_column_names(columns: Sequence[str], schema: StructType) -> list[str]:
    """Map source columns to ``schema`` field names, ignoring case and resolving aliases. Unmatched names are unchanged."""
    source_columns = {column.lower() for column in columns}
    canonical_names = {name: name for name in schema.names}
    canonical_names |= {
        alias: name
        for alias, name in COLUMN_ALIASES.items()
        if name in canonical_names and name not in source_columns
    }
    return [canonical_names.get(column.lower(), column) for column in columns]
