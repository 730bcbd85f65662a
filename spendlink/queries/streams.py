"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlink.queries.inputs import REPORT_DATE, Inputs, create_scratch_warehouse
from spendlink.sources.warehouse import Snapshot
from spendlink.streaming import jobs


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery], stream: DataFrame, *static_dfs: DataFrame
) -> Snapshot:
    warehouse = create_scratch_warehouse(stream.sparkSession)
    job(stream, *static_dfs, warehouse).awaitTermination()
    return warehouse.snapshot()


def _read_transaction_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).stream("merchant_transactions")


def stream_clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the cleaned accounts from a stream of raw CRM records."""
    account_stream = Inputs(spark, folder).stream("raw_crm_accounts")
    return _run_stream_to_completion(jobs.keep_accounts_clean, account_stream).read(
        jobs.ACCOUNTS.name
    )


def stream_match_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign account IDs to streaming transactions by fuzzy matching."""
    transaction_stream = _read_transaction_stream(spark, folder).select(
        "txn_id", "txn_date", "market", "merchant_name", "spend", "loaded_at"
    )
    return _run_stream_to_completion(
        jobs.match_arrivals, transaction_stream, Inputs(spark, folder).accounts()
    ).read(jobs.MATCHED_ARRIVALS)


def stream_dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the transaction stream, dropping purchases that are redelivered unchanged."""
    return _run_stream_to_completion(
        jobs.drop_resent_purchases, _read_transaction_stream(spark, folder)
    ).read(jobs.DISTINCT_PURCHASES)


def stream_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the penetration mart from the transaction stream."""
    snapshot = _run_stream_to_completion(
        jobs.track_penetration,
        _read_transaction_stream(spark, folder),
        Inputs(spark, folder).accounts(),
    )
    return snapshot.read(jobs.PENETRATION.name)


def stream_merchant_lifecycle(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Incrementally update the lifecycle mart from the transaction stream."""
    job = partial(jobs.track_merchants, as_of=as_of)
    return _run_stream_to_completion(
        job, _read_transaction_stream(spark, folder), Inputs(spark, folder).accounts()
    ).read(jobs.LIFECYCLE)


def stream_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Record each domain's conversion when its first managed purchase arrives."""
    snapshot = _run_stream_to_completion(
        jobs.track_conversions,
        _read_transaction_stream(spark, folder),
        Inputs(spark, folder).accounts(),
    )
    return snapshot.read(jobs.CONVERSIONS)


def stream_activity_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each domain's activity periods and reactivations from the transaction stream."""
    return _run_stream_to_completion(
        jobs.track_activity_spells, _read_transaction_stream(spark, folder)
    ).read(jobs.SPELLS.name)
