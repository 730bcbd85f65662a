"""Sync external catalog tables, including their partitions and statistics, with separately written data files.

A table or partition switches to its new location in a single statement. Spark cannot change a column's type, so on a
schema change the table is created under a staging name and then renamed. No statement here deletes data files, and each
is safe to retry after an interruption.
"""

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spendlink.functions.expressions import quoted, text_literal
from spendlink.sources.files import escape_glob

# Table properties holding hashes of the table or view definition, and of the last registered schema and locations.
_DEFINITION_PROPERTY = "spendlink.definition"
_STATE_PROPERTY = "spendlink.state"


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and the locations of its Parquet files.

    Attributes:
        schema: the table schema.
        location: a directory or, for an unpartitioned table, a glob. Statistics cannot be computed for a glob.
        partition_column: the column that the table is partitioned by, if any.
        partitions: partition directories keyed by partition value, escaped as in Spark's partition paths.
    """

    schema: StructType
    location: str
    partition_column: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def definition(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({quoted(self.partition_column)})"
            if self.partition_column
            else ""
        )
        return f"({self.schema.toNullable().toDDL()}) USING parquet {partition_clause}"

    @property
    def state(self) -> str:
        return _digest(
            self.schema.json(), self.location, sorted(self.partitions.items())
        )

    def partition(self, value: str) -> str:
        return f"PARTITION ({quoted(self.partition_column)} = {text_literal(unquote(value))})"


def register_external_table(
    spark: SparkSession, name: str, files: TableFiles, earlier: TableFiles | None = None
) -> None:
    """Register ``files`` as an external table under the qualified ``name``, and compute statistics for the optimizer.

    If the table still points to the ``earlier`` files, unchanged partitions are skipped.
    """
    properties = _get_table_properties(spark, name)
    if properties.get(_STATE_PROPERTY) == files.state:
        return
    if properties.get(_DEFINITION_PROPERTY) != _digest(files.definition):
        _create_external_table(spark, name, files)
    elif files.partition_column:
        current_locations = (
            earlier.partitions
            if earlier and properties.get(_STATE_PROPERTY) == earlier.state
            else {}
        )
        _sync_partitions(spark, name, files, current_locations)
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {text_literal(files.location)}")
    if files.partition_column or escape_glob(files.location) == files.location:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_STATE_PROPERTY}' = '{files.state}')"
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view with schema evolution enabled."""
    if _get_table_type(spark, name) == "VIEW":
        check_ownership(spark, name)
    else:
        _drop_if_owned(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION {_build_ownership_clause(query)} AS {query}"
    )


def check_ownership(spark: SparkSession, name: str) -> None:
    """Raise ``ValueError`` if ``name`` is an existing table or view that spendlink did not create."""
    if _get_table_type(
        spark, name
    ) and _DEFINITION_PROPERTY not in _get_table_properties(spark, name):
        raise ValueError(
            f"The catalog's {name} was not published by spendlink, and is left as it is."
        )


def _build_ownership_clause(definition: str) -> str:
    return f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(definition)}')"


def _create_external_table(spark: SparkSession, name: str, files: TableFiles) -> None:
    staging_table = f"{name}__draft"
    check_ownership(spark, name)
    _drop_if_owned(spark, staging_table)
    properties = _build_ownership_clause(files.definition)
    spark.sql(
        f"CREATE TABLE {staging_table} {files.definition} LOCATION {text_literal(files.location)} {properties}"
    )
    _add_partitions(spark, staging_table, files, files.partitions)
    _drop_if_owned(spark, name)
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _sync_partitions(
    spark: SparkSession, name: str, files: TableFiles, in_place: Mapping[str, str]
) -> None:
    existing_values = {
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    _add_partitions(spark, name, files, files.partitions.keys() - existing_values)
    for value in sorted(existing_values):
        if value not in files.partitions:
            spark.sql(f"ALTER TABLE {name} DROP {files.partition(value)}")
        elif (location := files.partitions[value]) != in_place.get(value):
            spark.sql(
                f"ALTER TABLE {name} {files.partition(value)} SET LOCATION {text_literal(location)}"
            )


def _add_partitions(
    spark: SparkSession, name: str, files: TableFiles, values: Collection[str]
) -> None:
    if values:
        clauses = (
            f"{files.partition(value)} LOCATION {text_literal(files.partitions[value])}"
            for value in values
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _drop_if_owned(spark: SparkSession, name: str) -> None:
    """Drop a view or external table owned by spendlink. If there is none, ensure that its catalog schema exists."""
    check_ownership(spark, name)
    if table_type := _get_table_type(spark, name):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a view or external table, or an empty dict for anything else.

    A managed table is never treated as owned by spendlink, since dropping it would delete its files.
    """
    if _get_table_type(spark, name) not in ("VIEW", "EXTERNAL"):
        return {}
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
