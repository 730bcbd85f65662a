"""Build and verify a dataset's Merkle manifest: a single root hash and an inclusion proof for every row.

Rows are the leaves of one tree per group, such as a language, and the subroots of these trees are the leaves of the top
tree. A change in one group therefore does not affect the other subroots. Hashes are SHA-256 as lowercase hex.

Each level is built by pivoting on slot, a node's position among its parent's children: one conditional aggregate per
slot turns the children into columns of the parent row. The parent hash covers all slot columns, and a child's siblings
are the columns other than its own. Proofs are propagated down the checkpointed levels, one row per parent, so every
join is one-to-one and no group exceeds the fanout. Only built-in functions are used, and texts are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, sha2

from spendlink.functions.expressions import (
    aliased_columns,
    quoted,
    text_literal,
    unique_column_name,
)
from spendlink.operators.joins import lookup_join
from spendlink.operators.ordering import with_global_row_number
from spendlink.operators.presentation import union_all
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_OUTPUT_COLUMNS = ("leaf", "subroot", "root", "proof")
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<slot: int, siblings: array<string>>>)"


def leaf_hash(exprs: Sequence[str]) -> str:
    """Return SQL that hashes ``exprs``, encoding each value as ``<byte length>:<text>``, or ``-`` if it is null."""
    encoded = (
        f"coalesce(octet_length(string({expr})) || ':' || string({expr}), '-')"
        for expr in exprs
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    key: str = "doc_id",
    fanout: int = 8,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``key``, ``group`` and ``carry`` columns with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaf is the ``leaf_hash`` of the row's ``fields``; other columns have no effect. Leaves are sorted by group and
    then key, ascending with nulls first. Ties are broken by hash, and each duplicate row gets its own leaf. Each level
    hashes consecutive runs of ``fanout`` nodes (the last may be shorter) into parents until one node remains. A proof
    lists, from the leaf up, each node's ``slot`` and its ``siblings`` from left to right.
    A single row is its own root and has an empty proof. Empty input produces an empty manifest with no root.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2.")
    passthrough_cols = [
        quoted(column)
        for column in dict.fromkeys([key, group, *carry])
        if column.lower() not in _OUTPUT_COLUMNS
    ]
    hashed = df.select(
        *aliased_columns(
            group=f"struct({quoted(group)})",
            key=quoted(key),
            hash=leaf_hash(list(map(quoted, fields))),
            item=f"struct({', '.join(passthrough_cols)})",
            row="monotonically_increasing_id()",
        )
    )
    # Checkpoint the hashes because sorting scans its input twice. Row IDs let it spread duplicates across partitions.
    numbered = with_global_row_number(
        checkpoint(hashed), ["group", "key", "hash", "row"]
    )
    # Use the position of each tree's first leaf as its ID, which also orders the trees by group.
    trees, metrics = checkpoint_with_metrics(
        numbered.groupBy("group").agg(
            *aliased_columns(tree="min(position)", width="count(*)")
        ),
        count="count(*)",
        widest="coalesce(max(width), 0)",
    )
    leaves = lookup_join(numbered, trees, ["group"], "inner", rescan=True)
    subtrees = _Forest.grown(
        leaves.withColumn("index", F.expr("position - tree")), metrics["widest"], fanout
    )

    subroots = with_global_row_number(
        subtrees.tops().selectExpr("struct(tree, hash AS subroot) AS item", "hash"),
        ["item"],
    )
    subroots = subroots.select(
        "*",
        *aliased_columns(tree="0L", index="position - 1", width=f"{metrics['count']}L"),
    )
    top_tree = _Forest.grown(subroots, metrics["count"], fanout)

    root = top_tree.tops().selectExpr(
        "tree", "struct(hash AS root) AS above", f"{_EMPTY_PROOF_SQL} AS proof"
    )
    subroot_proofs = top_tree.proofs(root).selectExpr(
        "item.tree", "struct(item.subroot, above.root) AS above", "proof"
    )
    return subtrees.proofs(checkpoint(subroot_proofs)).selectExpr(
        "item.*", "hash AS leaf", "above.*", "proof"
    )


def verify_proofs(manifest: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf_col`` and the proof, and ``verified``, true if it equals ``root``."""
    parent_hash = (
        "sha2(array_join(array_insert(step.siblings, step.slot + 1, node), ''), 256)"
    )
    recomputed = manifest.withColumn(
        "folded_root",
        F.expr(f"aggregate(proof, {quoted(leaf_col)}, (node, step) -> {parent_hash})"),
    )
    return recomputed.withColumn(
        "verified", F.expr("coalesce(folded_root = root, false)")
    )


def audit_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Add a ``verified`` column to ``df`` that is true if the manifest proves the row's inclusion under ``root``.

    Only ``root`` is trusted, so a modified row fails even if the manifest was altered to match it.
    """
    leaf_col = unique_column_name(df, "leaf")
    match_col = unique_column_name(df, "proven")
    valid_proofs = verify_proofs(
        manifest.selectExpr("leaf", "proof", f"{text_literal(root)} AS root")
    ).filter("verified")
    leaves = valid_proofs.selectExpr(
        f"leaf AS {leaf_col}", f"true AS {match_col}"
    ).distinct()
    joined = lookup_join(
        df.withColumn(leaf_col, F.expr(leaf_hash(list(map(quoted, fields))))),
        leaves,
        [leaf_col],
        rescan=True,
    )
    return joined.selectExpr(
        *map(quoted, df.drop("verified").columns),
        f"{match_col} IS NOT NULL AS verified",
    )


def diff_against_manifest(
    df: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Return each ``row_key`` and ``leaf`` whose counts in ``df`` (``found``) and the manifest (``listed``) differ.

    Inclusion proofs only cover rows that are present; this also detects deleted and duplicated rows. A modified row
    appears twice, under its old and new leaf hashes. Null keys compare equal, and unchanged data gives an empty result.
    The manifest is trusted here. Counts are partially aggregated before the shuffle, and texts are never shuffled.
    """
    leaf_sql = leaf_hash(list(map(quoted, fields)))
    expected = manifest.select(
        *aliased_columns(row_key=quoted(key), leaf="leaf", listed="1", found="0")
    )
    actual = df.select(
        *aliased_columns(row_key=quoted(key), leaf=leaf_sql, listed="0", found="1")
    )
    counts = (
        expected.union(actual)
        .groupBy("row_key", "leaf")
        .agg(*aliased_columns(listed="sum(listed)", found="sum(found)"))
    )
    return counts.filter("listed != found")


@dataclass(frozen=True)
class _Forest:
    """A set of Merkle trees, stored as one DataFrame per level from the leaves up.

    Each node has a ``tree`` ID, a zero-based ``index``, the ``width`` of its tree at that level, and a ``hash``. Leaves
    also have an ``item`` payload identifying what they represent, and parents store their children in the ``slots`` columns.
    """

    levels: list[DataFrame]
    slots: list[str]

    @classmethod
    def grown(cls, leaves: DataFrame, max_width: int, fanout: int) -> "_Forest":
        levels = [leaves.select("tree", "index", "width", "hash", "item")]
        slots = [f"slot{i}" for i in range(fanout)]
        while max_width > 1:
            child_sql = "struct(hash, item)" if len(levels) == 1 else "struct(hash)"
            pivot_exprs = {
                slot: f"first({child_sql}) FILTER (WHERE slot = {i})"
                for i, slot in enumerate(slots)
            }
            parents = (
                levels[-1]
                .filter("width > 1")
                .withColumn("slot", F.expr(f"index % {fanout}"))
                .groupBy(
                    "tree",
                    *aliased_columns(
                        index=f"index DIV {fanout}",
                        width=f"(width + {fanout - 1}) DIV {fanout}",
                    ),
                )
                .agg(*aliased_columns(**pivot_exprs))
                .withColumn(
                    "hash",
                    sha2(concat_ws("", *(f"{slot}.hash" for slot in slots)), 256),
                )
            )
            levels.append(checkpoint(parents))
            max_width = -(-max_width // fanout)
        return cls(levels, slots)

    def tops(self) -> DataFrame:
        """Return the root node of each tree."""
        return union_all(
            level.filter("width = 1").select("tree", "hash") for level in self.levels
        )

    def proofs(self, roots: DataFrame) -> DataFrame:
        """Return each leaf's ``item``, ``hash``, ``above`` and ``proof``, propagating the last two down from ``roots``."""

        def build_child_sql(i: int) -> str:
            sibling_hashes = ", ".join(
                f"{slot}.hash" for slot in self.slots if slot != self.slots[i]
            )
            return f"struct({i} AS slot, {self.slots[i]} AS child, array({sibling_hashes}) AS others)"

        children_sql = (
            f"inline(array({', '.join(map(build_child_sql, range(len(self.slots))))}))"
        )
        proof_sql = "array_prepend(proof, struct(slot, array_compact(others) AS siblings)) AS proof"
        frontier = []
        for level in reversed(self.levels[1:]):
            nodes = [level.filter("width = 1").join(roots.hint("merge"), "tree")]
            nodes += [
                level.join(node_proofs.drop("hash").hint("merge"), ["tree", "index"])
                for node_proofs in frontier
            ]
            unpivoted = union_all(nodes).selectExpr(
                "tree", "index", "above", "proof", children_sql
            )
            index_sql = f"index * {len(self.slots)} + slot AS index"
            frontier = [
                unpivoted.filter("child IS NOT NULL").selectExpr(
                    "tree", index_sql, "child.*", "above", proof_sql
                )
            ]
        singletons = (
            self.levels[0].filter("width = 1").join(roots.hint("merge"), "tree")
        )
        return union_all(
            df.select("item", "hash", "above", "proof")
            for df in [singletons, *frontier]
        )
