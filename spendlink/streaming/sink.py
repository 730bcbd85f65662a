"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlink.sources.warehouse import Update, Warehouse

# State never expires here, so use off-heap RocksDB with changelog checkpointing unless the session overrides it.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Update, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` once per micro-batch, committing the batch ID with its rows to detect replays.

    Without a trigger ``interval``, such as ``"1 minute"``, the query processes all available data and stops. Offsets
    and state are checkpointed in the warehouse under ``name``, so a restarted query resumes where it left off.
    """
    last_batch_key = f"{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.update() as update:
            if batch_id > update.before.notes.get(last_batch_key, -1):
                write_batch(update, batch_df)
                update.notes[last_batch_key] = batch_id
            else:
                # A replayed batch must still be computed, or Spark would not commit its state.
                batch_df.write.save(format="noop", mode="append")

    warehouse.register()
    conf = stream_df.sparkSession.conf
    for key, value in _STATE_STORE_CONFIG.items():
        conf.set(key, conf.get(key, value))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
