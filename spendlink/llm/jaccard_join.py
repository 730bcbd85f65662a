"""Exact Jaccard self-join on word shingles, using a pigeonhole join of parity sketches (see ``parity_sketches``).

Texts are compared after ASCII lowercasing. A text shorter than the shingle width yields a single shingle. A text that
is null or has no words yields an empty set and matches nothing. Shingles are represented by 64-bit hashes.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates are never paired.
2. Each node's sketch is split into blocks per size band. Only the rarest blocks required by the pigeonhole principle
   are kept, which excludes blocks dominated by boilerplate. Nodes that share a block form a bucket.
3. Each node is verified against a single hub: the most central node of its buckets. In a large cluster of near
   duplicates, this connects almost all nodes with one comparison each.
4. Nodes that remain unconnected are compared with the rest of their buckets, in tiles of bounded size. Two nodes that
   each have many unique shingles cannot match and are never paired. Buckets that are still skewed are first merged
   and split again by the pigeonhole principle; see ``loose_groups``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from spendlink.functions.expressions import aliased_columns, unique_column_name
from spendlink.llm.batches import map_texts, offsets_to_parent_indices
from spendlink.llm.documents import DOCUMENT_KEY, join_results
from spendlink.llm.loose_groups import (
    find_skewed_groups,
    merge_overlapping_groups,
    split_by_rare_tokens,
)
from spendlink.llm.parity_sketches import (
    BAND_MASK,
    ShingleSets,
    SimilarityConfig,
    block_signatures,
    find_verified_edges,
)
from spendlink.operators.graphs import connected_components
from spendlink.operators.joins import (
    Lookup,
    lookup_join,
    sparse_lookup_join,
    spread,
    get_target_parallelism,
    with_group_size,
)
from spendlink.sources.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)

TILE_BYTES_CONFIG_KEY = "spendlink.tile_bytes"
_DEFAULT_TILE_BYTES = 2 * 2**20
_BYTES_PER_MEMBER = 500
_MIN_TILE_MEMBERS = 64
_EDGES_PER_TASK = 500_000


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    ``component_id`` is the smallest id in the row's connected component: its own id if it has no matches, and null only
    if every id in the component is null.
    """
    assignments = _assign_components(docs, similarity)
    component_stats = (
        assignments.groupBy("component")
        .agg(*aliased_columns(smallest="min(document.doc_id)", n="count(*)"))
        .filter("n > 1")
    )
    return lookup_join(
        assignments, component_stats, ["component"], rescan=True
    ).selectExpr(
        "document.doc_id",
        "n_shingles",
        "coalesce(smallest, document.doc_id) AS component_id",
        "coalesce(n, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component, preserving all columns."""
    assignments = _assign_components(docs, similarity)
    canonical_sql = "min(struct(document.doc_id IS NULL, document)).document"
    canonical_docs = (
        assignments.groupBy("component")
        .agg(*aliased_columns(keeper=canonical_sql, n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    decisions = lookup_join(
        assignments, canonical_docs, ["component"], "inner", rescan=True
    ).groupBy("document")
    decisions, metrics = checkpoint_with_metrics(
        decisions.agg(
            *aliased_columns(stays="bool_or(document = keeper)", n="count(*)")
        ).filter("NOT stays OR n > 1"),
        repeated_keepers="count_if(stays)",
    )
    joined, decision_col = join_results(docs, DOCUMENT_KEY, decisions, ["stays"])
    deduplicated = joined.filter(f"{decision_col} IS NULL")
    if metrics["repeated_keepers"]:
        key_col = unique_column_name(joined, "key")
        exact_duplicates = joined.filter(f"{decision_col}.stays").withColumn(
            key_col, expr(DOCUMENT_KEY)
        )
        deduplicated = deduplicated.union(
            exact_duplicates.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(decision_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets (``doc_id_a``, ``doc_id_b``, ``jaccard``) and an id mapping.

    The mapping gives each row's ``doc_id`` the ``representative`` id used for its shingle set in the pairs. Prefer
    ``near_duplicate_components`` for data with large clusters of near duplicates, which produce many pairs.
    """
    corpus = _Corpus.of(docs, similarity)
    candidates = corpus.meetings()
    members = candidates.selectExpr(
        "hub.node AS group", "node", "node AS label"
    ).distinct()
    members = members.selectExpr("*", "true AS asks", "true AS answers")
    edges = corpus.verifier(candidates).links(members, every_link=True)
    edges = edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
    ).distinct()
    representatives = checkpoint(
        corpus.rows.groupBy("node").agg(
            *aliased_columns(representative="min(document.doc_id)")
        )
    )
    for endpoint in "ab":
        edges = lookup_join(
            edges, representatives.toDF(endpoint, f"id_{endpoint}"), [endpoint], "inner"
        )
    pairs = edges.selectExpr(
        "least(id_a, id_b) AS doc_id_a", "greatest(id_a, id_b) AS doc_id_b", "jaccard"
    )
    return pairs, lookup_join(
        corpus.rows, representatives, ["node"], rescan=True
    ).select("document.doc_id", "representative")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and numeric ``component`` label."""
    corpus = _Corpus.of(docs, similarity)
    candidates = corpus.meetings()
    verifier = corpus.verifier(candidates)

    node_hubs = (
        candidates.groupBy("node")
        .agg(*aliased_columns(group="max(hub).node"))
        .filter("node != group")
    )
    hub_groups = node_hubs.selectExpr(
        "group", "explode(array(node, group)) AS node"
    ).distinct()
    hub_edges = verifier.links(
        hub_groups.selectExpr(
            "*", "node AS label", "node = group AS asks", "NOT asks AS answers"
        )
    )

    # Nodes with the same label are already connected. Buckets whose hubs share a label are searched as one group.
    labeled = lookup_join(
        candidates,
        hub_edges.selectExpr("b AS node", "a AS label"),
        ["node"],
        rescan=True,
    )
    labeled = labeled.selectExpr(
        "hub.node AS hub", "node", "coalesce(label, node) AS label"
    )
    members = lookup_join(
        labeled, hub_edges.selectExpr("b AS hub", "a AS group"), ["hub"]
    )
    members = members.selectExpr(
        "coalesce(group, hub) AS group", "node", "label"
    ).distinct()
    remaining_edges = verifier.links(
        _get_pending_comparisons(checkpoint(members), verifier)
    )

    edges = hub_edges.union(remaining_edges).select("a", "b")
    components = connected_components(
        edges.coalesce(1 + edges.count() // _EDGES_PER_TASK)
    )
    assignments = lookup_join(corpus.rows, components, ["node"], rescan=True)
    return checkpoint(
        assignments.selectExpr(
            "document", "n_shingles", "coalesce(component, node) AS component"
        )
    )


def _get_pending_comparisons(members: DataFrame, verifier: "_Verifier") -> DataFrame:
    """Assign query (``asks``) and target (``answers``) roles for the comparisons left after hub verification.

    An unconnected member, whose label differs from its group, is compared with every other member unless both are
    outliers (see ``_Verifier.peculiar``). Each group is split in two. The first compares unconnected non-outliers with
    all members. The second compares unconnected outliers with connected non-outliers.
    """
    pending_groups = members.filter("label != group").select("group").distinct()
    members = checkpoint(
        lookup_join(members, pending_groups, ["group"], "semi", rescan=True)
    )
    if skewed_groups := find_skewed_groups(members):
        members = merge_overlapping_groups(members, skewed_groups)
    outliers = verifier.peculiar(members.select("node").distinct()).selectExpr(
        "node", "true AS peculiar"
    )
    flagged = lookup_join(members, outliers, ["node"], rescan=True).select(
        "*", *aliased_columns(stray="label != group", ordinary="peculiar IS NULL")
    )
    roles_sql = """stack(2, 2 * group, stray AND ordinary, true,
                        2 * group + 1, stray AND NOT ordinary, ordinary AND NOT stray) AS (group, asks, answers)"""
    members = flagged.selectExpr("node", "label", roles_sql).filter("asks OR answers")
    return (
        split_by_rare_tokens(members, verifier.shingles, verifier.similarity)
        if skewed_groups
        else members
    )


@dataclass(frozen=True)
class _Corpus:
    """Sketched documents. ``rows`` maps each to its ``node``, and ``nodes`` has one row per distinct shingle set."""

    similarity: SimilarityConfig
    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Corpus":
        def sketch_batch(batch: pa.Array) -> list:
            sets = ShingleSets.of(batch, similarity.width)
            return [sets.sizes, sets.digests(), block_signatures(sets, similarity)]

        texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
        schema = "n_shingles long, digest binary, bands array<struct<spare: int, signatures: array<long>>>"
        sketched = map_texts(texts, lambda: sketch_batch, schema)
        sketched = scratch_table(
            sketched.withColumn("row", monotonically_increasing_id())
        )
        digest_stats = (
            sketched.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*aliased_columns(original="min(row)", n="count(*)"))
        )
        assignments = sparse_lookup_join(
            sketched, digest_stats.filter("n > 1").drop("n"), ["digest"]
        )
        assignments = assignments.withColumn("node", coalesce("original", "row"))
        nodes = assignments.filter("node = row").select("node", "document", "bands")
        return cls(
            similarity,
            texts,
            assignments.select("node", "document", "n_shingles"),
            nodes,
        )

    def meetings(self) -> DataFrame:
        """Run the pigeonhole join, pairing each ``node`` with the ``hub`` of every bucket it shares with another node."""
        bands = self.nodes.selectExpr("node", "inline(bands)")
        blocks = bands.selectExpr("node", "spare", "explode(signatures) AS block")
        # Blocks unique to one node sort first by frequency and yield no candidates, so they can be dropped early.
        shared_blocks = with_group_size(blocks, "block", "holders").filter(
            "holders > 1"
        )
        rarest_blocks = (
            shared_blocks.groupBy("node", expr(f"block & {BAND_MASK}"), "spare")
            .agg(
                *aliased_columns(
                    blocks="sort_array(collect_list(struct(holders, block)))"
                )
            )
            .filter("size(blocks) > spare")
            .selectExpr("node", "slice(blocks, 1, size(blocks) - spare) AS blocks")
        )
        # The more frequent a node's rarest blocks are, the more central it is in its group.
        scored_nodes = checkpoint(
            rarest_blocks.selectExpr(
                "node",
                "aggregate(blocks, 0L, (n, b) -> n + b.holders) AS centrality",
                "blocks.block",
            )
        )
        entries = scored_nodes.selectExpr(
            "node", "centrality", "explode(block) AS block"
        )
        hubs = (
            entries.groupBy("block")
            .agg(*aliased_columns(hub="max(struct(centrality, node))", n="count(*)"))
            .filter("n > 1")
        )
        candidates = lookup_join(
            entries, hubs.drop("n"), ["block"], "inner", rescan=True
        )
        return checkpoint(candidates.select("node", "hub").distinct())

    def verifier(self, candidates: DataFrame) -> "_Verifier":
        """Build a verifier with the text of each candidate node."""
        candidate_nodes = lookup_join(
            self.nodes.select("node", "document"),
            candidates.select("node").distinct(),
            ["node"],
            "semi",
        )
        texts = sparse_lookup_join(self.texts, candidate_nodes, ["document"], "inner")
        texts = scratch_table(
            texts.selectExpr(
                "node", "octet_length(text) AS bytes", "text"
            ).dropDuplicates(["node"])
        )
        return _Verifier(
            self.similarity,
            Lookup(texts.select("node", "bytes"), ["node"]),
            texts.select("node", "text"),
        )


@dataclass(frozen=True)
class _Verifier:
    similarity: SimilarityConfig
    sizes: Lookup
    texts: DataFrame

    def shingles(self, nodes: DataFrame) -> DataFrame:
        """Explode ``nodes`` into one row per ``shingle``, with the ``node`` and the ``size`` of its shingle set."""
        width = self.similarity.width

        def explode_shingles(batch: pa.Array) -> list:
            sets = ShingleSets.of(batch, width)
            return [
                offsets_to_parent_indices(sets.offsets),
                np.repeat(sets.sizes, sets.sizes),
                sets.hashes.view(np.int64),
            ]

        texts = lookup_join(self.texts, nodes, ["node"], "semi", rescan=True)
        return map_texts(
            texts, lambda: explode_shingles, "size long, shingle long", unfolds=True
        )

    def peculiar(self, nodes: DataFrame) -> DataFrame:
        """Return outliers: ``nodes`` whose unique shingles exceed their share of the allowed symmetric difference."""
        numerator, denominator = self.similarity.ratio
        return (
            self.shingles(nodes)
            .groupBy("shingle")
            .agg(
                *aliased_columns(holders="count(*)", node="min(node)", size="min(size)")
            )
            .filter("holders = 1")
            .groupBy("node", "size")
            .count()
            .filter(
                f"count * {denominator + numerator} > size * {denominator - numerator}"
            )
            .select("node")
        )

    def links(self, members: DataFrame, every_link: bool = False) -> DataFrame:
        """Return verified edges (``a``, ``b``, ``jaccard``) from queries to targets within each ``group``.

        ``members`` flags queries with ``asks`` and targets with ``answers``. Each member also has a ``node`` and a
        ``label``, which is shared by nodes already known to be connected.
        """
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            nodes, *roles = (
                tile[name].to_numpy() for name in ("node", "asks", "answers", "label")
            )
            edges = find_verified_edges(
                tile["text"].combine_chunks(), *roles, similarity, every_link
            )
            edges = np.array(edges, [("a", int), ("b", int), ("jaccard", float)])
            return pa.table(
                {
                    "a": nodes[edges["a"]],
                    "b": nodes[edges["b"]],
                    "jaccard": edges["jaccard"].copy(),
                }
            )

        tiles = spread(self._tiles(members), "group", "tile").groupBy("group", "tile")
        return checkpoint(
            tiles.applyInArrow(verify_tile, "a long, b long, jaccard double")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Partition each group's comparisons into a grid of tiles, with queries as rows and targets as columns.

        Each side of a tile is bounded by text size and by the average number of members per task. Within a group,
        either all queries are also targets or none are. If all are, their rows are ``mirrored`` in the first columns,
        and the tiles below the diagonal are skipped.
        """
        spark = members.sparkSession
        sized_members, metrics = checkpoint_with_metrics(
            self.sizes.join(members, "inner"), members="count(*)"
        )
        tile_bytes = int(
            spark.conf.get(TILE_BYTES_CONFIG_KEY, str(_DEFAULT_TILE_BYTES))
        )
        members_per_tile = max(
            metrics["members"] // get_target_parallelism(spark), _MIN_TILE_MEMBERS
        )
        weight_sql = f"least(greatest((bytes + {_BYTES_PER_MEMBER}) / {tile_bytes}, 1 / {members_per_tile}), 1)"
        dimension_cols = aliased_columns(
            height=f"ceil(sum({weight_sql} * int(asks)))",
            mirrored="IF(height > 1 AND bool_or(asks AND answers), height, 0)",
            width=f"mirrored + ceil(IF(mirrored > 0, sum({weight_sql} * int(NOT asks)), sum({weight_sql} * int(answers))))",
        )
        grids = (
            sized_members.groupBy("group")
            .agg(*dimension_cols)
            .filter("height > 0 AND width > 0")
        )
        row_tiles_sql = "IF(asks, sequence(y * width + IF(mirrored > 0, y, 0), (y + 1) * width - 1), array())"
        column_tiles_sql = "IF(answers, sequence(x, IF(x < mirrored, x + 1, height) * width - 1, width), array())"
        coordinate_cols = aliased_columns(
            y="pmod(xxhash64(node), height)",
            x="IF(asks AND mirrored > 0, y, mirrored + pmod(xxhash64(node, 1), width - mirrored))",
        )
        role_cols = aliased_columns(
            asks="asks AND tile DIV width = y", answers="answers AND tile % width = x"
        )
        return (
            lookup_join(sized_members, grids, ["group"], "inner", rescan=True)
            .select("*", *coordinate_cols)
            .join(self.texts.hint("merge"), "node")
            .selectExpr(
                "*",
                f"explode(array_union({column_tiles_sql}, {row_tiles_sql})) AS tile",
            )
            .select("group", "tile", "node", "label", "text", *role_cols)
        )
