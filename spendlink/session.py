"""SparkSession setup with defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The JVM and Python each hold a few off-heap copies of an Arrow batch, so Spark's default batch size is too large.
    ARROW_BATCH_CONFIG_KEY: "4m",
    # Disable the relation cache so that REFRESH TABLE is not needed after another session publishes a table.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # A refresh runs many small stages; cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("spendlink").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run independent callables in one thread each so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, func: Callable, items: Collection) -> dict:
    """Apply ``func`` to each item using ``run_concurrently`` and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )
