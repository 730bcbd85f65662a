"""Reduce skew in Jaccard join candidate groups whose members are similar but fall below the match threshold.

Pages generated from one template share many blocks, so the same candidate pairs recur across buckets. These buckets
are first merged into one group, which is then split by prefix filtering. Shingles that occur in exactly the same
members are collapsed into one weighted token. With tokens sorted rarest first, two matching sets reach their next
common token before either exceeds its mismatch budget, so each member joins one subgroup per token in that prefix.
Skewed subgroups are split again on the following token for as long as that lowers the cost. No matches are lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spendlink.functions.expressions import aliased_columns
from spendlink.llm.parity_sketches import SimilarityConfig
from spendlink.operators.graphs import connected_components
from spendlink.operators.joins import lookup_join
from spendlink.operators.presentation import union_all
from spendlink.sources.checkpoints import checkpoint, checkpoint_with_metrics

# Unconnected member counts above which a group is considered skewed, and above which computing its tokens pays off.
_SKEW_THRESHOLD = 64
_TOKEN_SPLIT_THRESHOLD = 256
# Estimated cost of replicating a text to one more tile, in pairwise comparisons.
_PAIRS_PER_COPY = 64


def find_skewed_groups(members: DataFrame) -> DataFrame | None:
    """Return groups with too many ``strays`` (members whose label differs from the group ID), or None if there are none."""
    group_counts = members.groupBy("group").agg(
        *aliased_columns(
            strays="count_if(label != group)", settled="count_if(label = group)"
        )
    )
    skewed_groups, metrics = checkpoint_with_metrics(
        group_counts.filter(f"strays > {_SKEW_THRESHOLD}"), groups="count(*)"
    )
    return skewed_groups if metrics["groups"] else None


def merge_overlapping_groups(members: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Merge ``skewed_groups`` that share members when doing so reduces the number of candidate pairs."""
    if skewed_groups.count() < 2:
        return members
    skewed_df = checkpoint(
        lookup_join(members, skewed_groups, ["group"], "inner", rescan=True)
    )
    skewed_df = lookup_join(
        skewed_df,
        connected_components(skewed_df.select("group", "node")),
        ["node"],
        rescan=True,
    )
    skewed_df = checkpoint(
        skewed_df.withColumn("component", coalesce("component", "node"))
    )
    agg_exprs = aliased_columns(
        apart="sum(double(strays))",
        nodes="count(DISTINCT node)",
        best="max(struct(settled, group))",
    )
    mergeable = (
        skewed_df.groupBy("component")
        .agg(*agg_exprs)
        .filter("double(nodes) * (nodes - best.settled) < apart")
    )
    leaders = lookup_join(
        skewed_df,
        mergeable.selectExpr("component", "best.group AS leader"),
        ["component"],
        "inner",
        True,
    )
    group_mapping = (
        lookup_join(
            members, leaders.select("node", "leader").distinct(), ["node"], rescan=True
        )
        .groupBy("group")
        .agg(
            *aliased_columns(
                leader="IF(count(leader) = count(*) AND min(leader) = max(leader), min(leader), NULL)"
            )
        )
        .dropna()
    )
    merged = lookup_join(members, group_mapping, ["group"], rescan=True)
    return checkpoint(
        merged.selectExpr(
            "coalesce(leader, group) AS group", "node", "label"
        ).distinct()
    )


def split_by_rare_tokens(
    members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Split each skewed ``group`` into subgroups that together contain all of its matching pairs.

    A group is skewed if many of its members are on both the probe side (``asks``) and the build side (``answers``).
    ``get_shingles`` maps a DataFrame of nodes to one row per ``node`` and ``shingle``, with the shingle set's ``size``.
    """
    finished, pending = [], checkpoint(members)
    while True:
        has_tokens = "tokens" in pending.columns
        skew_filter = (
            f"mutual > {_SKEW_THRESHOLD if has_tokens else _TOKEN_SPLIT_THRESHOLD}"
        )
        skewed_groups, metrics = checkpoint_with_metrics(
            _estimate_group_costs(pending).filter(skew_filter), groups="count(*)"
        )
        if not metrics["groups"]:
            return union_all(df.select(members.columns) for df in [*finished, pending])
        skewed_df = lookup_join(
            pending, skewed_groups.select("group"), ["group"], "semi", rescan=True
        )
        subgroups = _explode_by_token(
            skewed_df
            if has_tokens
            else _with_tokens(skewed_df, get_shingles, similarity)
        )
        subgroup_costs = checkpoint(_estimate_group_costs(subgroups, "parent"))
        cost_deltas = subgroup_costs.selectExpr("parent AS group", "cost").union(
            skewed_groups.selectExpr("group", "-cost")
        )
        # Limit each subgroup to half of its parent's cost, so the number of iterations is logarithmic in that cost.
        savings_check = aliased_columns(
            saves="sum(cost) < 0 AND 2 * max(cost) <= -min(cost)"
        )
        groups_to_split = checkpoint(
            cost_deltas.groupBy("group").agg(*savings_check).filter("saves")
        )
        finished.append(
            lookup_join(pending, groups_to_split, ["group"], "anti", rescan=True)
        )
        accepted = lookup_join(
            subgroup_costs,
            groups_to_split.selectExpr("group AS parent"),
            ["parent"],
            "semi",
            rescan=True,
        )
        pending = checkpoint(
            lookup_join(
                subgroups.drop("parent"),
                accepted.select("group"),
                ["group"],
                "semi",
                rescan=True,
            )
        )


def _estimate_group_costs(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Estimate each group's cost in pairwise comparisons, dropping groups that need no comparisons."""
    cost_sql = (
        f"double(count_if(asks)) * count_if(answers) + {_PAIRS_PER_COPY} * count(*)"
    )
    agg_exprs = aliased_columns(
        mutual="count_if(asks AND answers)", size="count(*)", cost=cost_sql
    )
    return (
        members.groupBy("group", *extra_keys)
        .agg(*agg_exprs)
        .filter("mutual > 0 AND size > 1")
    )


def _with_tokens(
    members: DataFrame, get_shingles: Callable, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's weighted ``tokens`` and its prefix bounds, ``passed`` and ``reach``.

    The bounds are the cumulative weights between which the next common token must start. Every list ends with the
    same zero-weight sentinel token, which pairs up sets that could match without any further common token.
    """
    shingles = get_shingles(members.select("node").distinct())
    shingle_stats = shingles.groupBy("shingle").agg(
        *aliased_columns(holders="count(*)", parity="bit_xor(xxhash64(node))")
    )
    tokens = (
        shingle_stats.groupBy("holders", "parity")
        .agg(*aliased_columns(shingle="min(shingle)", weight="count(*)"))
        .drop("parity")
    )
    start_sql = "sum(weight) OVER (PARTITION BY node ORDER BY holders, shingle) - weight AS start"
    sentinel_sql = "struct(size AS start, 0L AS weight, 0L AS shingle)"
    tokens_by_node = (
        lookup_join(shingles, tokens, ["shingle"], "inner", rescan=True)
        .selectExpr("*", start_sql)
        .groupBy("node", "size")
        .agg(
            *aliased_columns(
                tokens=f"array_append(collect_list(struct(start, weight, shingle)), {sentinel_sql})"
            )
        )
    )
    tokenized = checkpoint(
        lookup_join(members, tokens_by_node, ["node"], "inner", rescan=True)
    )
    numerator, denominator = similarity.ratio
    min_match_size = f"greatest(smallest, (size * {numerator} + {denominator - 1}) DIV {denominator})"
    min_overlap = f"((size + {min_match_size}) * {numerator} + {numerator + denominator - 1}) DIV {numerator + denominator}"
    min_sizes = tokenized.groupBy("group").agg(*aliased_columns(smallest="min(size)"))
    with_min_size = lookup_join(tokenized, min_sizes, ["group"], "inner", rescan=True)
    return with_min_size.selectExpr(
        *members.columns, "tokens", "0L AS passed", f"size - {min_overlap} AS reach"
    )


def _explode_by_token(members: DataFrame) -> DataFrame:
    """Explode each member into one row per token that could be the next one it shares with a matching set."""
    return members.selectExpr(
        "*", "explode(filter(tokens, t -> t.start BETWEEN passed AND reach)) AS next"
    ).selectExpr(
        "* EXCEPT (group, passed, reach, next)",
        "group AS parent",
        "xxhash64(group, next.shingle) AS group",
        "next.start + next.weight AS passed",
        "reach + next.weight AS reach",
    )
