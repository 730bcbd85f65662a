"""Publish tables atomically so that readers never see a partial write.

Overwriting plain Parquet is not atomic, and Spark has no table swap. So every write goes to a new staging folder,
and a small versioned manifest lists the folders that make up each table. Creating that manifest atomically commits
all tables in an update, along with the job's progress metadata. A job that stops before the commit changes nothing.

A warehouse supports a single writer process at a time and any number of readers.
"""

import json
import logging
import re
import threading
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from spendlink.functions.expressions import aliased_columns
from spendlink.session import map_concurrently
from spendlink.sources.catalog_tables import (
    TableFiles,
    register_external_table,
    register_view,
    check_ownership,
)
from spendlink.sources.evolution import get_untyped_columns, widen_schema
from spendlink.sources.files import Folder, escape_glob

ROOT_CONFIG_KEY = "spendlink.warehouse_root"
# The ``partition_by`` value for a table that currently has a single partition.
SINGLE_PARTITION_VALUE = "0"

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "table_part"
_UNPARTITIONED = ""

_log = logging.getLogger(__name__)


def get_persistent_root(spark: SparkSession, name: str) -> str:
    """Return a persistent warehouse path under ``ROOT_CONFIG_KEY``, falling back to Spark's warehouse directory."""
    parent = (
        spark.conf.get(ROOT_CONFIG_KEY, None)
        or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/spendlink"
    )
    return f"{parent.rstrip('/')}/{name}"


def _get_version_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(f"Not a table name: {name!r}")


@dataclass(frozen=True)
class Table:
    """Table metadata. ``folders`` maps each partition value to its data folders, relative to the warehouse root."""

    schema: dict[str, Any]
    folders: dict[str, list[str]] = field(default_factory=dict)
    partition_by: str | None = None
    data_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def writes(self) -> set[str]:
        """Return the staging folders that the table still references."""
        return {
            folder.split(f"/{_PARTITION_COLUMN}=")[0]
            for paths in self.folders.values()
            for folder in paths
        }

    def files(self, root: str, name: str) -> TableFiles:
        """Return the catalog file layout, which is partitioned only if each value of a column has one folder."""
        folders = [folder for paths in self.folders.values() for folder in paths]
        if self.partition_by in self.columns.names and len(folders) == len(
            self.folders
        ):
            partitions = {
                value: f"{root}/{folder}" for value, (folder,) in self.folders.items()
            }
            return TableFiles(
                self.columns, f"{root}/{name}", self.partition_by, partitions
            )
        escaped_folders = (re.sub("[,}]", r"\\\g<0>", folder) for folder in folders)
        location = (
            "{" + ",".join(escaped_folders) + "}"
            if len(folders) > 1
            else next(iter(folders), f"{name}/empty")
        )
        return TableFiles(self.columns, f"{escape_glob(root)}/{location}")


@dataclass(frozen=True)
class View:
    """A persistent view that filters a published ``source`` by ``condition`` and selects SQL ``expressions``."""

    source: str
    expressions: list[str] = field(default_factory=lambda: ["*"])
    condition: str = "true"

    def writes(self) -> set[str]:
        return set()


@dataclass(frozen=True)
class Snapshot:
    """All tables, views and progress metadata (``notes``) as of one version."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, Table | View] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        partition_folders = self.tables[name].folders
        partition_values = partition_folders if partitions is None else partitions
        return [
            f"{self.root}/{folder}"
            for value in partition_values
            for folder in partition_folders.get(value, [])
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        if name not in self.tables:
            raise LookupError(f"No table {name} has been published in {self.root}")
        table = self.tables[name]
        if isinstance(table, View):
            return (
                self.read(table.source, partitions)
                .filter(table.condition)
                .selectExpr(*table.expressions)
            )
        paths = list(map(escape_glob, self.paths(name, partitions)))
        return self.spark.read.load(
            paths, table.data_format, table.columns, **table.options
        )


class Update:
    """Staged writes that are committed atomically. Each write method returns the number of rows written.

    Adding rows to a table widens its schema as needed, or raises ``evolution.LossyChange`` if it cannot.
    """

    def __init__(self, before: Snapshot, folder: Folder):
        self.before = before
        self.tables: dict[str, Table | View] = {}
        self.notes: dict[str, Any] = {}
        self.staged: list[str] = []
        self._folder = folder

    def preview(self) -> Snapshot:
        """Return a snapshot of the warehouse with this update's staged changes applied."""
        return replace(
            self.before,
            tables=self.before.tables | self.tables,
            notes=self.before.notes | self.notes,
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        data_format: str = "parquet",
        **options: str,
    ) -> int:
        """Create or replace a table. ``partition_by`` is a column, or a SQL expression that yields a short value."""
        return self._add(
            name,
            rows,
            Table(rows.schema.jsonValue(), {}, partition_by, data_format, options),
        )

    def replace_all(
        self, tables: Mapping[str, DataFrame], **options: str
    ) -> dict[str, int]:
        """Create or replace several tables concurrently."""
        return map_concurrently(
            self.before.spark,
            lambda name: self.replace(name, tables[name], **options),
            tables,
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Append rows to a table, creating it with ``partition_by`` if it does not exist."""
        table = self.preview().tables.get(name)
        return (
            self._add(name, rows, table)
            if table
            else self.replace(name, rows, partition_by)
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to several tables concurrently."""
        return map_concurrently(
            self.before.spark, lambda name: self.append(name, tables[name]), tables
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Collection[str]
    ) -> int:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        table = self.preview().tables[name]
        retained_folders = {
            value: paths
            for value, paths in table.folders.items()
            if value not in partitions
        }
        return self._add(name, rows, replace(table, folders=retained_folders))

    def clear(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self.tables[name] = Table(schema.jsonValue())

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table, or widen an existing table to fit ``schema``. New columns read as null."""
        table = self.preview().tables.get(name) or Table(schema.jsonValue())
        self.tables[name] = replace(
            table, schema=widen_schema(table.columns, schema).jsonValue()
        )

    def define(self, name: str, view: View) -> None:
        """Create or replace a view, validating it against its source immediately. No rows are written."""
        _validate_table_name(name)
        replace(self.before, tables=self.preview().tables | {name: view}).read(
            name, partitions=[]
        )
        self.tables[name] = view

    def _add(self, name: str, rows: DataFrame, table: Table) -> int:
        _validate_table_name(name)
        if rows.schema.toNullable() != table.columns.toNullable():
            table = replace(
                table, schema=widen_schema(table.columns, rows.schema).jsonValue()
            )
            rows = rows.to(table.columns)
        staging_dir = self._folder.reserve(name)
        self.staged.append(staging_dir)
        if table.partition_by:
            # Rebalancing keeps the file count per partition low while splitting large partitions across tasks.
            rows = rows.selectExpr(
                "*", f"string({table.partition_by}) AS {_PARTITION_COLUMN}"
            )
            rows = (
                rows
                if table.partition_by == SINGLE_PARTITION_VALUE
                else rows.hint("rebalance", _PARTITION_COLUMN)
            )
        if table.data_format == "parquet":
            rows = rows.drop(*get_untyped_columns(table.columns))
        write_metrics = Observation()
        rows.observe(write_metrics, *aliased_columns(rows="count(*)")).write.save(
            f"{self._folder.path}/{staging_dir}",
            table.data_format,
            partitionBy=_PARTITION_COLUMN if table.partition_by else None,
            **table.options,
        )
        row_count = write_metrics.get["rows"]
        new_folders = (
            {_UNPARTITIONED: staging_dir} if row_count or not table.folders else {}
        )
        if table.partition_by:
            subdirs = [
                child
                for child in self._folder.children(staging_dir)
                if child.startswith(_PARTITION_COLUMN)
            ]
            new_folders = {
                child.partition("=")[2]: f"{staging_dir}/{child}" for child in subdirs
            }
        merged_folders = {
            value: [*table.folders.get(value, []), folder]
            for value, folder in new_folders.items()
        }
        self.tables[name] = replace(table, folders=table.folders | merged_folders)
        _log.info("Wrote %d rows for %s", row_count, name)
        return row_count


class Warehouse:
    """A folder of published tables.

    If ``database`` is set, each Parquet table and view is also registered in that catalog database; ``databases``
    overrides it per name. Catalog updates are not atomic: they are applied table by table and partition by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        databases: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._database = database
        self._databases = databases or {}
        self._folder = Folder(spark, root)
        self._superseded: dict[str, set[str]] = {}
        self._newest_seen = 0
        self._publishing = threading.Lock()

    @property
    def root(self) -> str:
        return self._folder.path

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Tables read from one snapshot are consistent with each other."""
        version = self._newest_seen
        if not version:
            files = self._folder.children(_VERSIONS_DIR)
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in files
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._folder.has(_get_version_path(version + 1)):
            version += 1
        if not version:
            return Snapshot(self.spark, self.root)
        self._newest_seen = version
        manifest = json.loads(self._folder.read_text(_get_version_path(version)))
        tables = {
            name: (View if "source" in entry else Table)(**entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def catalog_name(self, name: str) -> str | None:
        """Return the qualified catalog name of a table or view, or ``None`` if it has no database."""
        database = self._databases.get(name, self._database)
        return f"{database}.{name}" if database else None

    def register(self) -> None:
        """Sync the whole catalog to the latest version, for when it is new or an interrupted job left it stale."""
        with self._publishing:
            latest = self.snapshot()
            for name in latest.tables:
                self._register(name, latest)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Stage writes inside the block and commit them on exit. On failure, roll back without affecting readers.

        The update is also rolled back if any of its catalog names fails the ownership check.
        """
        update = Update(self.snapshot(), self._folder)
        try:
            yield update
            for name, table in update.tables.items():
                if self._is_in_catalog(name, table):
                    check_ownership(self.spark, self.catalog_name(name))
        except Exception:
            for staging_dir in update.staged:
                self._folder.release(staging_dir)
            raise
        if update.tables or update.notes:
            with self._publishing:
                self._publish(update)

    def unused_folders(self) -> list[str]:
        """List orphaned folders: superseded data and abandoned staging folders left by earlier processes.

        A ``Warehouse`` deletes only what it wrote itself, leaving these to the storage retention policy. Call this
        only while no job is writing, since an active staging folder also looks orphaned.
        """
        in_use = {
            folder
            for table in self.snapshot().tables.values()
            for folder in table.writes()
        }
        table_names = [
            name for name in self._folder.children() if not name.startswith("_")
        ]
        existing = {
            f"{name}/{child}"
            for name in table_names
            for child in self._folder.children(name)
        }
        return sorted(
            f"{self.root}/{folder}"
            for folder in existing - in_use
            if re.search(r"/[0-9a-f]{32}$", folder)
        )

    def _publish(self, update: Update) -> None:
        latest = self.snapshot()
        if any(
            latest.tables.get(name) != update.before.tables.get(name)
            for name in update.tables
        ):
            raise RuntimeError(
                "Another job changed these tables meanwhile: "
                + ", ".join(update.tables)
            )
        new_snapshot = Snapshot(
            self.spark,
            self.root,
            latest.version + 1,
            latest.tables | update.tables,
            latest.notes | update.notes,
        )
        tables = {name: asdict(table) for name, table in new_snapshot.tables.items()}
        self._folder.create_text(
            _get_version_path(new_snapshot.version),
            json.dumps({"tables": tables, "notes": new_snapshot.notes}),
        )
        for name, table in update.tables.items():
            self._register(name, new_snapshot, latest.tables.get(name))
            # Defer deleting superseded data until the table's next commit so that in-flight queries can finish.
            for folder in self._superseded.pop(name, ()):
                self._folder.release(folder)
            previous_folders = (
                latest.tables[name].writes() if name in latest.tables else set()
            )
            staged_folders = {
                folder for folder in update.staged if folder.startswith(f"{name}/")
            }
            self._superseded[name] = (
                previous_folders | staged_folders
            ) - table.writes()

    def _is_in_catalog(self, name: str, table: Table | View) -> bool:
        is_readable = (
            self.catalog_name(table.source)
            if isinstance(table, View)
            else table.data_format == "parquet"
        )
        return bool(is_readable and self.catalog_name(name))

    def _register(
        self, name: str, snapshot: Snapshot, previous: Table | View | None = None
    ) -> None:
        table = snapshot.tables[name]
        qualified_name = self.catalog_name(name)
        if not self._is_in_catalog(name, table):
            return
        if isinstance(table, View):
            self._register(table.source, snapshot)
            query = f"SELECT {', '.join(table.expressions)} FROM {self.catalog_name(table.source)} WHERE {table.condition}"
            register_view(self.spark, qualified_name, query)
        else:
            previous_files = (
                previous.files(self.root, name) if isinstance(previous, Table) else None
            )
            register_external_table(
                self.spark, qualified_name, table.files(self.root, name), previous_files
            )
