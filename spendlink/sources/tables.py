"""Batch and streaming table readers."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, StructType

from spendlink.functions.expressions import text_literal
from spendlink.schemas import SOURCE_TABLES, resolve_column_names
from spendlink.sources.csv import read_csv
from spendlink.sources.files import Folder, escape_glob

_STREAM_BYTES_PER_CORE = 256 * 2**20


def read_table(
    spark: SparkSession,
    source: str | None = None,
    columns: Sequence[str] | None = None,
    data_format: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a catalog table or, given a ``data_format``, a path or connector such as ``jdbc``."""
    df = (
        spark.read.load(source, data_format, **options)
        if data_format
        else spark.table(source)
    )
    return df.select(*columns) if columns else df


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, extra_columns: bool = False
) -> DataFrame:
    """Read Parquet files with a declared schema.

    With ``extra_columns``, the file schemas are merged so that no data is lost: undeclared columns follow the declared
    ones, and fractional columns keep their source type. Conflicting column types across files fail the job.
    """
    if not extra_columns:
        return spark.read.schema(schema).parquet(path)
    return conform_to_schema(spark.read.parquet(path, mergeSchema=True), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, cast and reorder columns to match ``schema``, preserving fractional types and placing extra columns last."""
    df = df.toDF(*resolve_column_names(df.columns, schema))
    fractional_fields = {
        field.name: field
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    }
    declared_fields = [
        fractional_fields.get(field.name, field)
        for field in schema
        if field.name in df.columns
    ]
    return df.to(
        StructType(
            [
                *declared_fields,
                *(field for field in df.schema if field.name not in schema.names),
            ]
        )
    )


def read_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read all columns of a job input: a qualified catalog table, ``*.csv`` files, or otherwise Parquet."""
    if source.lower().endswith(".csv"):
        return read_csv(spark, source, schema)
    if re.fullmatch(r"\w+(\.\w+){1,2}", source) and not source.lower().endswith(
        ".parquet"
    ):
        return conform_to_schema(read_table(spark, source), schema)
    return read_parquet(spark, source, schema, extra_columns=True)


def fingerprint_input_files(dfs: Sequence[DataFrame]) -> int:
    """Return a hash that changes when an input file is added, removed or rewritten. Only file metadata is read."""
    paths = [escape_glob(unquote(path)) for df in dfs for path in df.inputFiles()]
    if not paths:
        return 0
    files_df = dfs[0].sparkSession.read.load(paths, "binaryFile")
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, which defaults to a few file splits per core.
    """
    bytes_per_batch = (
        bytes_per_batch
        or _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    source = Folder(spark, path)
    if source.is_file():
        # The streaming file source only accepts a directory or a glob.
        parent, _, name = source.path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class SourceTables:
    """A directory that stores each source table as ``<table>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str, extra_columns: bool = False) -> DataFrame:
        return read_parquet(
            self.spark, self.path(table), SOURCE_TABLES[table], extra_columns
        )

    def own_name(self, prefix: str) -> str:
        """Return a schema or warehouse name unique to this source directory, based on a hash of its path."""
        return f"{prefix}_{zlib.crc32(self.path('').encode()):08x}"

    def register(self, table: str) -> str:
        """Register an external table in this directory's dedicated catalog schema, and return its qualified name."""
        schema_name = self.own_name("sources")
        name = f"{schema_name}.{table}"
        location = text_literal(Folder(self.spark, self.path(table)).path)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} USING parquet OPTIONS (mergeSchema true, path {location})"
        )
        self.spark.catalog.refreshTable(name)
        return name

    def stream(self, table: str) -> DataFrame:
        return read_stream(self.spark, self.path(table), SOURCE_TABLES[table])
