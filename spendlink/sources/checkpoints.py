"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from spendlink.functions.expressions import aliased_columns
from spendlink.session import run_concurrently, is_local_mode
from spendlink.sources.files import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="spendlink-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or current_dir
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
                )
            checkpoint_dir = _get_temp_dir().name
        if not current_dir or not current_dir.startswith(
            Folder(spark, checkpoint_dir).path
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results that are read more than once."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_all(*frames: DataFrame) -> tuple[DataFrame, ...]:
    """Checkpoint several independent DataFrames concurrently."""
    return tuple(
        run_concurrently(
            frames[0].sparkSession, *(partial(checkpoint, frame) for frame in frames)
        )
    )


def scratch_table(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back. Use instead of ``checkpoint`` for iterative state.

    A checkpoint inherits the size estimate of its plan. Joins multiply estimates, so they grow with each iteration until
    planning alone takes longer than the job. Reading from Parquet resets the estimate to the actual size.
    """
    path = make_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_with_metrics(
    frame: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_fn(
        frame.observe(observation, *aliased_columns(**aggregates))
    )
    return checkpointed_df, observation.get
