"""Cluster names by their embeddings into segments with similar industry and spelling."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from spendlink.matching.vectors import l2_normalize
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

_MIN_PARTITIONS = 4
_NAMES_PER_PARTITION = 100_000


def cluster_names(
    vectors: DataFrame, clusters: int = 20, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the L2-normalized, non-zero vectors from ``get_latest_valid_vectors``.

    Returns two DataFrames: each ``raw_name`` with its ``cluster_id`` and squared ``distance`` to the centroid, and
    each ``cluster_id`` with its centroid (``center``) and size (``names``).
    """
    points, metrics = checkpoint_with_metrics(
        l2_normalize(vectors.filter("exists(embedding, x -> x != 0)")).select(
            "raw_name", "unit_vector"
        ),
        differ="min(hash(unit_vector)) < max(hash(unit_vector))",
        names="count(*)",
    )
    # K-means initialization depends on partitioning and row order, so derive both from the names for reproducibility.
    num_partitions = _MIN_PARTITIONS + metrics["names"] // _NAMES_PER_PARTITION
    points = checkpoint(
        points.repartition(num_partitions, "raw_name").sortWithinPartitions("raw_name")
    )
    points = points.withColumn("features", array_to_vector("unit_vector"))
    if metrics["differ"]:
        clustered = (
            KMeans(k=clusters, seed=seed, maxIter=15, predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )
    else:
        clustered = points.withColumn("cluster_id", lit(0))
    mean = vector_to_array(Summarizer.mean(col("features")))
    centers = checkpoint(
        clustered.groupBy("cluster_id").agg(
            mean.alias("center"), count("*").alias("names")
        )
    )
    distance_sql = "aggregate(zip_with(unit_vector, center, (x, c) -> (x - c) * (x - c)), 0D, (total, d) -> total + d)"
    # Safe to broadcast: there is only one row per cluster, regardless of input size.
    with_centers = clustered.join(broadcast(centers), "cluster_id")
    return (
        with_centers.selectExpr(
            "raw_name", "cluster_id", f"round({distance_sql}, 9) AS distance"
        ),
        centers,
    )
