"""Load CSV exports into typed raw tables, quarantining malformed lines.

Valid rows, rejected lines and loaded file names are committed atomically, so a file is never loaded partially or
more than once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from spendlink.operators.joins import lookup_join
from spendlink.operators.presentation import union_all
from spendlink.schemas import EXPORT_LINES, PURCHASES, RAW_ACCOUNTS
from spendlink.sources.checkpoints import checkpoint
from spendlink.sources.csv import parse_lines, read_lines
from spendlink.sources.files import Folder
from spendlink.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class Feed:
    """The target table and schema for one type of export file."""

    table: str
    schema: StructType

    @property
    def quarantine(self) -> str:
        return f"{self.table}_rejected"

    @property
    def ledger(self) -> str:
        return f"{self.table}_files"


ACCOUNT_FEED = Feed("raw_accounts", RAW_ACCOUNTS)
TRANSACTION_FEED = Feed(
    "raw_transactions",
    StructType(
        [
            StructField(f.name, f.dataType, nullable=f.name != "txn_id")
            for f in PURCHASES
        ]
    ),
)


def load_lines(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> None:
    """Load a DataFrame of export lines, skipping files that are already loaded."""
    pending = _exclude_loaded_files(warehouse.snapshot(), feed, lines)
    _load_batch(
        warehouse,
        feed,
        checkpoint(_parse_feed_lines(feed, pending.to(EXPORT_LINES))),
        pending.select("file_name").distinct(),
    )


def load_folder(
    warehouse: Warehouse, feed: Feed, path: str, files_per_batch: int = 1_000
) -> None:
    """Incrementally load new ``.csv`` files from a folder. Previously loaded files are not opened."""
    spark = warehouse.spark
    folder = Folder(spark, path)

    def create_files_df(file_names: list[str]) -> DataFrame:
        return spark.createDataFrame(
            [(name,) for name in file_names], "file_name string"
        )

    csv_files = create_files_df(
        [name for name in folder.children() if name.lower().endswith(".csv")]
    )
    pending = sorted(
        row.file_name
        for row in _exclude_loaded_files(
            warehouse.snapshot(), feed, csv_files
        ).collect()
    )
    for start in range(0, len(pending), files_per_batch):
        file_names = pending[start : start + files_per_batch]
        lines = read_lines(
            spark, folder.path, file_names, partial(_parse_feed_lines, feed)
        )
        _load_batch(
            warehouse,
            feed,
            lines.selectExpr("bigint(NULL) AS line_id", "*"),
            create_files_df(file_names),
        )


def read_load_outcomes(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return every loaded line with its parsed values or its rejection reason."""
    outcomes = union_all([snapshot.read(feed.table), snapshot.read(feed.quarantine)])
    return outcomes.select(
        "line_id", "file_name", "line_no", "reject_reason", *feed.schema.names
    )


def _exclude_loaded_files(snapshot: Snapshot, feed: Feed, rows: DataFrame) -> DataFrame:
    if feed.ledger not in snapshot.tables:
        return rows
    return lookup_join(
        rows, snapshot.read(feed.ledger), ["file_name"], "anti", rescan=True
    )


def _parse_feed_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    return parse_lines(lines, feed.schema).withColumn(
        "line_text", expr("IF(reject_reason IS NULL, NULL, line_text)")
    )


def _load_batch(
    warehouse: Warehouse, feed: Feed, checkpointed_lines: DataFrame, files: DataFrame
) -> None:
    parsed = checkpointed_lines.filter("is_record").drop("is_record")
    with warehouse.update() as update:
        update.append_all(
            {
                feed.table: parsed.filter("reject_reason IS NULL").drop(
                    "line_text", "reject_reason"
                ),
                feed.quarantine: parsed.filter("reject_reason IS NOT NULL").drop(
                    *feed.schema.names
                ),
                feed.ledger: files,
            }
        )
