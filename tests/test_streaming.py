"""Tests that streaming jobs match their batch results across micro-batches, arrival orders, restarts and replays."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlink.queries.inputs import REPORT_DATE
from spendlink.sources.sinks import KeyedTable
from spendlink.sources.warehouse import View
from spendlink.streaming import jobs
from tests.helpers import collect_sorted, session_settings

# Maps each expected result to (job, whether the job takes accounts, output table).
STREAM_CASES = {
    "stream_clean_accounts": (jobs.keep_accounts_clean, False, jobs.ACCOUNTS.name),
    "stream_dedup_transactions": (
        jobs.drop_resent_purchases,
        False,
        jobs.DISTINCT_PURCHASES,
    ),
    "stream_activity_spells": (jobs.track_activity_spells, False, jobs.SPELLS.name),
    "stream_match_transactions": (jobs.match_arrivals, True, jobs.MATCHED_ARRIVALS),
    "stream_penetration": (jobs.track_penetration, True, jobs.PENETRATION.name),
    "stream_merchant_lifecycle": (
        partial(jobs.track_merchants, as_of=REPORT_DATE),
        True,
        jobs.LIFECYCLE,
    ),
    "stream_conversions": (jobs.track_conversions, True, jobs.CONVERSIONS),
}


def test_growing_table_is_repartitioned_to_limit_write_amplification(spark, warehouse):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"), F.max("text").alias("text"))

    counts = KeyedTable("counts", "id", merge)
    paths_by_version = []
    with session_settings(spark, {"spendlink.partition_bytes": "16000"}):
        for ids in (range(10), range(100_000), range(0, 100_000, 500), range(0)):
            batch = spark.range(ids.start, ids.stop, ids.step).selectExpr(
                "id", "1L n", "sha2(string(id), 384) text"
            )
            with warehouse.update() as update:
                counts.add(update, batch)
                update.define("even", View("counts", condition="id % 2 = 0"))
            paths_by_version.append(set(warehouse.snapshot().paths("counts")))
    assert collect_sorted(warehouse.read("even").selectExpr("count(*)", "sum(n)")) == [
        (50_000, 50_205)
    ]

    def get_total_bytes(paths: set[str]) -> int:
        return sum(
            file.stat().st_size
            for path in paths
            for file in Path(path.removeprefix("file:")).glob("*.parquet")
        )

    initial, after_growth, after_upsert, after_empty_batch = paths_by_version
    assert (
        len(initial) == 1
        and len(after_upsert - after_growth) <= 200
        and after_upsert == after_empty_batch
    )
    assert (
        get_total_bytes(after_upsert - after_growth) < get_total_bytes(after_upsert) / 3
    )
    assert not Path(warehouse.root.removeprefix("file:"), "even").exists()
