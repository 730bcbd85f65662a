"""Connected components and label propagation on DataFrames. Every iteration is checkpointed to shared storage."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)

_ARROW_BATCHES_PER_CONTRACTION = 100
# Without a cap, shortcuts around a cycle would keep doubling until their lengths overflow.
_MAX_SHORTCUT_LENGTH = 2**40


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by its smallest node.

    These root nodes have no row of their own. Edges are redirected toward smaller nodes by the large-star and
    small-star steps of Kiveris et al. ("Connected components in MapReduce and beyond", 2014). The iteration count is
    polylogarithmic in component size, and no task has to hold an entire component.
    """
    src, dst = edges.columns
    parent_edges = edges.where(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS component"
    )
    while True:
        parent_edges = checkpoint(
            parent_edges.mapInPandas(_contract_edges, parent_edges.schema)
        )
        if _has_converged(parent_edges):
            return parent_edges
        parent_edges = _small_star(scratch_table(_large_star(parent_edges)))


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find locally on bounded chunks of edges, reducing shuffles without changing the components."""
    while chunk := list(islice(batches, _ARROW_BATCHES_PER_CONTRACTION)):
        nodes, node_indices = np.unique(
            pd.concat(chunk).to_numpy().ravel(), return_inverse=True
        )
        root = np.arange(len(nodes))
        while not np.array_equal(
            src_roots := root[node_indices[::2]], dst_roots := root[node_indices[1::2]]
        ):
            np.minimum.at(
                root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        has_parent = root != np.arange(len(nodes))
        yield pd.DataFrame(
            {"node": nodes[has_parent], "component": nodes[root[has_parent]]}
        )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in only that edge."""
    endpoints = edges.selectExpr("posexplode(array(node, component)) AS (side, value)")
    return (
        endpoints.groupBy("value")
        .agg(*aliased_columns(tangled="min(side) = 0 AND count(*) > 1"))
        .where("tangled")
        .isEmpty()
    )


def _min_neighbor_per_node(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(*aliased_columns(smallest="min(component)"))
        .toDF(key, "smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, _min_neighbor_per_node(edges, "component"), ["component"], rescan=True
    )
    return joined.selectExpr(
        "node", "coalesce(smallest, component) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, _min_neighbor_per_node(edges, "node"), ["node"], rescan=True
    )
    return joined.selectExpr(
        "IF(component = smallest, node, component) AS node", "smallest AS component"
    ).distinct()


def propagate_labels(memberships: DataFrame) -> DataFrame:
    """Propagate labels between nodes that share a hub, assigning each node the label of its nearest source.

    ``memberships`` has ``node`` and ``hub`` columns, which share a type and are never equal, and the node's ``label``,
    which is null except on sources. Every node reachable from a source is returned with its ``hops`` and the smallest
    label at that distance. Propagating through hubs avoids generating all pairs of a large hub's members.

    In each iteration, vertices whose best label changed send it to their neighbors. Each vertex also adds one shortcut
    edge between two of its neighbors, whose span doubles every iteration (path doubling). A chain therefore converges
    in a logarithmic number of iterations. Every shortcut represents a real path, so distances are never underestimated.
    """
    memberships = scratch_table(memberships)
    edges = shortcuts = _symmetrize_paths(
        memberships.selectExpr("node AS source", "hub AS target", "1L AS length")
    )
    sources = (
        memberships.where("label IS NOT NULL")
        .groupBy("node")
        .agg(*aliased_columns(label="min(label)"))
    )
    labels = sources.selectExpr(
        "node AS source", "0L AS distance", "label", "true AS changed"
    )
    while True:
        shortcuts = scratch_table(_double_paths(shortcuts))
        messages = lookup_join(
            edges.union(shortcuts),
            labels.where("changed"),
            ["source"],
            "inner",
            rescan=True,
        )
        candidates = labels.selectExpr(
            "source", "distance", "label", "false AS changed"
        ).union(messages.selectExpr("target", "distance + length", "label", "changed"))
        best = candidates.groupBy("source").agg(
            *aliased_columns(best="min(struct(distance, label, changed))")
        )
        labels, metrics = checkpoint_with_metrics(
            best.select("source", "best.*"), scratch_table, n="count_if(changed)"
        )
        if not metrics["n"]:
            return labels.where("distance % 2 = 0").selectExpr(
                "source AS node", "label", "int(distance / 2) AS hops"
            )


def _symmetrize_paths(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "length"
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Build a shortcut through each vertex between its smallest and largest neighbors in ``paths``."""
    endpoints = paths.groupBy("source").agg(
        *aliased_columns(
            a="min(struct(target, length))", b="max(struct(target, length))"
        )
    )
    shortcuts = endpoints.selectExpr(
        "a.target AS source", "b.target AS target", "a.length + b.length AS length"
    )
    return _symmetrize_paths(
        shortcuts.where(f"source != target AND length < {_MAX_SHORTCUT_LENGTH}")
    )
