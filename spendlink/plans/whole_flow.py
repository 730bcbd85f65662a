"""End-to-end pipeline, from ingesting new CSV files to publishing the tables for all three dashboards."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spendlink.matching.semantic import PairScorer
from spendlink.matching.settings import DEFAULT_SETTINGS, MatchSettings
from spendlink.matching.vectors import VectorSource
from spendlink.plans.deliveries import publish_dashboards
from spendlink.plans.loads import (
    ACCOUNT_FEED,
    TRANSACTION_FEED,
    Feed,
    load_folder,
    load_lines,
)
from spendlink.plans.refresh import full_refresh
from spendlink.session import run_concurrently
from spendlink.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class Intake:
    """The input data for one raw table.

    Attributes:
        history: historical records that predate the first file. They are loaded once.
        files: a folder of CSV files, or a DataFrame of their lines. Each file is loaded once.
    """

    history: DataFrame | None = None
    files: str | DataFrame | None = None


def run_pipeline(
    warehouse: Warehouse,
    accounts: Intake,
    transactions: Intake,
    vectors: VectorSource | None = None,
    as_of: date | None = None,
    settings: MatchSettings = DEFAULT_SETTINGS,
    scorer: PairScorer | None = None,
) -> Snapshot:
    """Ingest new data, then clean, match, build the marts and publish the dashboards from all stored data.

    Malformed lines are quarantined. If a stage fails, downstream stages do not run and their existing tables stay
    readable. Rerunning the job gives the same result as an uninterrupted run.
    """
    as_of = as_of or date.today()
    raw_tables = run_concurrently(
        warehouse.spark,
        lambda: _ingest_feed(warehouse, ACCOUNT_FEED, accounts),
        lambda: _ingest_feed(warehouse, TRANSACTION_FEED, transactions),
    )
    full_refresh(warehouse, *raw_tables, vectors, as_of, settings, scorer)
    return publish_dashboards(warehouse, as_of)


def _ingest_feed(warehouse: Warehouse, feed: Feed, source: Intake) -> DataFrame:
    with warehouse.update() as update:
        if source.history is not None and not update.before.notes.get(
            f"{feed.table}.has_history"
        ):
            update.append(feed.table, source.history)
            update.notes[f"{feed.table}.has_history"] = True
    if isinstance(source.files, DataFrame):
        load_lines(warehouse, feed, source.files)
    elif source.files:
        load_folder(warehouse, feed, source.files)
    return warehouse.read(feed.table).drop("line_id", "file_name", "line_no")
