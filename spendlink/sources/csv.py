"""CSV exports: a fail-fast reader, a line parser that reports reject reasons, and writer options."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, from_csv, lit, lower, raise_error, when
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.operators.joins import lookup_join
from spendlink.schemas import resolve_column_names
from spendlink.sources.checkpoints import checkpoint
from spendlink.sources.csv_records import read_records
from spendlink.sources.files import escape_glob

DATE_FORMAT = "M/d/yy"

# Options that round-trip any string, including line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def _build_cast_expr(expr: str, field: StructField) -> str:
    """Build SQL that casts a string expression to the field's type, yielding null for invalid values."""
    if isinstance(field.dataType, IntegralType):
        expr = rf"regexp_extract({expr}, r'\A(-?[0-9]+)(\.0)?\z', 1)"
    elif isinstance(field.dataType, DateType):
        pattern = r"r'\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z'"
        expr = f"IF({expr} RLIKE {pattern}, regexp_replace({expr}, {pattern}, '20$3-$1-$2'), NULL)"
    return f"try_cast({expr} AS {field.dataType.simpleString()})"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, dates formatted like ``3/7/25`` and integers that may end in ``.0``.

    Columns are matched by header name and cast to the types in ``schema``; undeclared columns remain strings. Empty
    fields become null, and quoted fields may contain line breaks. An invalid value or a record with the wrong number of
    fields fails the job. Use ``parse_lines`` to quarantine malformed lines instead.

    Spark's reader cannot split multiline CSV files, so each goes to a single task. Files larger than the split size are
    therefore split into records by ``csv_records`` first, and then parsed in parallel.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    # Disable column pruning, which would hide records with the wrong number of fields.
    raw_df = reader.option("columnPruning", False).csv(
        path, reader.csv(path).schema, multiLine=True
    )
    if split_size := _get_split_size_if_exceeded(spark, path):
        large_files_df = spark.read.text(path, lineSep="\n").filter(
            f"_metadata.file_size > {split_size}"
        )
        raw_df = raw_df.filter(f"_metadata.file_size <= {split_size}").union(
            _parse_records(read_records(large_files_df), raw_df.columns)
        )
    raw_df = raw_df.toDF(*resolve_column_names(raw_df.columns, schema))

    def cast_or_raise(field: StructField) -> Column:
        name = quoted(field.name)
        error_expr = (
            f"raise_error({text_literal(f'Unreadable {field.name}: ')} || {name})"
        )
        return F.expr(
            f"IF({name} IS NULL, NULL, coalesce({_build_cast_expr(name, field)}, {error_expr}))"
        )

    return raw_df.withColumns(
        {
            field.name: cast_or_raise(field)
            for field in schema
            if field.name in raw_df.columns
        }
    )


def _get_split_size_if_exceeded(spark: SparkSession, path: str) -> int | None:
    """Return Spark's split size in bytes if any file exceeds it and the path has no partition columns, else None."""
    files_df = spark.read.load(path, "binaryFile")
    sql_conf = spark._jsparkSession.sessionState().conf()
    total_bytes, max_file_bytes = files_df.selectExpr(
        "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
    ).first()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    split_size = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )
    return (
        split_size
        if max_file_bytes > split_size and files_df.columns[-1] == "content"
        else None
    )


def _parse_records(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse complete records into string columns, validating and dropping header rows.

    As in Spark's reader, a file's line endings are normalized to line feeds inside quoted fields.
    """
    names = [f"field{index}" for index in range(len(header))]
    record_expr = r"IF(endswith(record, '\r'), replace(left(record, length(record) - 1), '\r\n', '\n'), record)"
    options = {"escape": '"', "mode": "FAILFAST"}
    fields = from_csv(
        F.expr(record_expr), ", ".join(f"{name} string" for name in names), options
    )
    actual, expected = (
        array(*map(lower, cols))
        for cols in (map(fields.getField, names), map(lit, header))
    )
    header_error = raise_error(concat(lit("A CSV file has another header: "), "record"))
    is_data = (
        when(~records_df.is_header, True)
        .when(actual == expected, False)
        .otherwise(header_error)
    )
    return records_df.filter(is_data).select(fields.alias("fields")).select("fields.*")


def format_csv_columns(df: DataFrame) -> DataFrame:
    """Cast every column to a string for export, formatting dates with ``DATE_FORMAT``."""
    templates = {
        True: f"date_format({{0}}, '{DATE_FORMAT}') AS {{0}}",
        False: "string({0}) AS {0}",
    }
    return df.selectExpr(
        *(templates[f.dataType == DateType()].format(quoted(f.name)) for f in df.schema)
    )


def read_lines(
    spark: SparkSession,
    directory: str,
    file_names: Sequence[str],
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read and checkpoint the lines of the given files, returning ``file_name``, ``line_no`` and ``line_text``.

    ``transform_fn`` modifies or adds columns before the checkpoint, and must preserve every row. Large files are read in
    splits, so lines are numbered within each split and then offset by the line counts of the preceding splits.
    """
    paths = [escape_glob(f"{directory}/{name}") for name in file_names]
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line_text",
    )
    lines_df = checkpoint(transform_fn(lines_df))
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(*aliased_columns(lines="count(*)", last_id="max(row_id)"))
        .selectExpr(
            "*",
            "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_id AS shift",
        )
    )
    joined_df = lookup_join(
        lines_df,
        offsets_df.drop("lines", "last_id"),
        ["file_name", "split_start"],
        rescan=True,
    )
    other_columns = "* EXCEPT (file_name, split_start, row_id, shift)"
    return joined_df.selectExpr(
        "file_name", "int(row_id + shift) AS line_no", other_columns
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into the columns of ``schema``, adding ``is_record`` and ``reject_reason``.

    Blank lines and headers are not records. The reason is ``shape`` for malformed quoting or a wrong number of fields,
    ``number`` for an integer that is malformed, out of range, or missing from a non-nullable column, ``date`` likewise
    for a date, and null for a valid line. All parsed columns of a rejected line are null. Fields are extracted with a
    regex because Spark's CSV parser silently repairs malformed quoting.
    """
    record_expr = r"regexp_replace(line_text, r'\A\x{FEFF}|\r\z', '')"
    header_prefix = text_literal(schema.names[0] + ",")
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields_expr = rf"""
        CASE WHEN NOT contains(record, '"') THEN split(record, ',')
             WHEN record RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
             THEN transform(regexp_extract_all(record || ',', r'{_FIELD_PATTERN},', 1), f -> {unquote_expr})
        END"""
    raw_exprs = {
        field.name: f"nullif(get(fields, {index}), '')"
        for index, field in enumerate(schema)
    }

    def build_invalid_condition(type_class: type) -> str:
        checks = [
            f"{quoted(field.name)} IS NULL"
            + (f" AND {raw_exprs[field.name]} IS NOT NULL" if field.nullable else "")
            for field in schema
            if isinstance(field.dataType, type_class)
        ]
        return " OR ".join(checks) or "false"

    reject_reason_expr = f"""
        CASE WHEN fields IS NULL OR size(fields) != {len(schema)} THEN 'shape'
             WHEN {build_invalid_condition(IntegralType)} THEN 'number'
             WHEN {build_invalid_condition(DateType)} THEN 'date'
        END"""
    return (
        lines_df.withColumn("record", F.expr(record_expr))
        .withColumn("fields", F.expr(fields_expr))
        .selectExpr(
            "*",
            *(
                f"{_build_cast_expr(raw_exprs[field.name], field)} AS {quoted(field.name)}"
                for field in schema
            ),
        )
        .withColumn("reject_reason", F.expr(reject_reason_expr))
        .selectExpr(
            *map(quoted, lines_df.columns),
            f"record != '' AND NOT startswith(record, {header_prefix}) AS is_record",
            "reject_reason",
            *(
                f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in map(quoted, schema.names)
            ),
        )
    )
