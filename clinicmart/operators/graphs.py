"""Hierarchy traversal and connected components using pointer jumping.

Each iteration multiplies the distance a pointer spans, so a chain of any length takes a logarithmic
number of iterations, none of which holds more than one row per node or edge. Each iteration is checkpointed
to shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    posexplode,
    when,
)

from clinicmart.functions.columns import sums
from clinicmart.operators.joins import lookup_by_foreign_key, skew_join
from clinicmart.sources.scratch import Snapshot, snapshot

# Three hops quadruple the span per iteration, which needs half as many writes as doubling it.
_HOPS_PER_ITERATION = 3


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` upward from each ``node`` and add its ``root`` and its ``depth`` below that root.

    A parent must be null or another row's node. Root and depth are null for a node that is in a
    cycle or leads into one.
    """
    is_root = isnull("parent")
    state = snapshot(
        nodes.withColumns(
            {
                "root": coalesce("parent", "node"),
                "depth": (~is_root).cast("bigint"),
                "arrived": is_root,
            }
        )
    )
    resolved: list[DataFrame] = []
    while True:
        all_nodes = _union([*resolved, state]).select(
            "node", "root", "depth", "arrived"
        )
        next_hop = all_nodes.toDF("root", "next_root", "next_depth", "next_arrived")
        resolved.append(state.filter("arrived"))
        state = state.filter(~col("arrived"))
        hop_updates = {
            "root": col("next_root"),
            "depth": col("depth") + col("next_depth"),
            "arrived": col("next_arrived"),
        }
        for _ in range(_HOPS_PER_ITERATION):
            state = (
                skew_join(state, next_hop, ["root"])
                .withColumns(hop_updates)
                .select(*state.columns)
            )
        checkpoint = Snapshot.take(state, rows=count("*"), arrivals=count_if("arrived"))
        state = checkpoint.rows
        # Depths are contiguous, so if no node reaches a root in an iteration, only cycles remain.
        if checkpoint.totals["arrivals"] in (0, checkpoint.totals["rows"]):
            break
    null_if_unresolved = {
        name: when(col("arrived"), col(name)) for name in ("root", "depth")
    }
    return _union([*resolved, state]).withColumns(null_if_unresolved).drop("arrived")


def aggregate_subtrees(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the weights over each ``node`` and all of its descendants.

    ``parent`` must be null or another row's node. Members of a cycle are all descendants of each other, and
    each node still counts once. ``nodes`` is read several times, so pass a materialised table.
    """
    state = nodes.select(
        "node", col("parent").alias("jump"), col("node").alias("lowest"), *weights
    )
    resolved = []
    while True:
        state = snapshot(_propagate_totals(state, weights))
        # A node reached by the longest hop may have deeper descendants, or be part of a cycle.
        reached_by_max_hop = col("longest_hop") == _HOPS_PER_ITERATION
        not_converged = (col("longest_hop") == _HOPS_PER_ITERATION - 1) | (
            reached_by_max_hop & col("found_lower")
        )
        if state.filter(not_converged).isEmpty():
            break
        is_active = reached_by_max_hop | isnotnull("jump")
        resolved.append(state.filter(~is_active))
        state = state.filter(is_active)

    # The longest hop now reaches exactly the cycle members, and ``lowest`` identifies their cycle.
    cycle_members = state.filter(reached_by_max_hop).select("node", "lowest")
    cycle_descendants = skew_join(
        state.select("node", "jump"), cycle_members.toDF("jump", "lowest"), ["jump"]
    )
    cycle_totals = (
        cycle_descendants.join(nodes, "node").groupBy("lowest").agg(*sums(*weights))
    )
    results = [
        *resolved,
        state.filter(~reached_by_max_hop),
        skew_join(cycle_members, cycle_totals, ["lowest"]),
    ]
    return _union([result.select("node", *weights) for result in results])


def _propagate_totals(state: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, extending each node's span by ``_HOPS_PER_ITERATION`` times its size.

    With a span of n, ``jump`` is the nth ancestor, the weights cover the descendants fewer than n
    levels down, and ``lowest`` is the minimum node fewer than n levels up.
    """
    hops = [f"hop_{index}" for index in range(1, _HOPS_PER_ITERATION + 1)]
    with_ancestors = state.select(
        "node", "lowest", *weights, col("jump").alias(hops[0])
    )
    for hop, next_hop in zip(hops, [*hops[1:], "jump"]):
        with_ancestors = lookup_by_foreign_key(
            with_ancestors,
            hop,
            state,
            "node",
            **{next_hop: "jump", f"lowest_{hop}": "lowest"},
        )
    min_node = least("lowest", *(f"lowest_{hop}" for hop in hops))
    node_updates = {
        "jump": col("jump"),
        "lowest": min_node,
        "found_lower": min_node < col("lowest"),
    }

    messages = with_ancestors.withColumns(node_updates).select(
        posexplode(array("node", *hops)).alias("hop", "to"), *node_updates, *weights
    )
    return (
        messages.filter(isnotnull("to"))
        .groupBy(col("to").alias("node"))
        .agg(
            *sums(*weights),
            F.max("hop").alias("longest_hop"),
            *(
                F.max(when(col("hop") == 0, col(name))).alias(name)
                for name in node_updates
            ),
        )
    )


def build_star_edges(
    df: DataFrame, keys: Sequence[str], node: str, hub: str
) -> DataFrame:
    """Link nodes that share non-null keys to their group's minimum node, in column ``hub``, omitting self-loops.

    This gives the same connectivity as linking every pair, with only one edge per member.
    """
    groups = df.groupBy(*keys).agg(
        F.min(node).alias(hub), F.max(node).alias("_highest")
    )
    multi_node_groups = groups.filter(col(hub) < col("_highest")).drop("_highest")
    return skew_join(df, multi_node_groups, keys, where=col(node) != col(hub))


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each ``node`` that is linked to another, labelled with the minimum node of its ``component``.

    Each node attaches to its lowest neighbour, the resulting trees are contracted into their roots, and the
    edges between trees form the next, smaller graph. Every two iterations at least halve the node count.
    """

    def normalise_edges(df: DataFrame, *endpoints: str) -> DataFrame:
        oriented = df.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        )
        return snapshot(oriented.filter(col("node") != col("parent")).distinct())

    edges = normalise_edges(edges, src_column, dst_column)
    levels = []
    while not edges.isEmpty():
        parent_candidates = edges.unionByName(
            edges.select(col("parent").alias("node")), allowMissingColumns=True
        )
        roots = find_roots(
            parent_candidates.groupBy("node").agg(F.min("parent").alias("parent"))
        ).select("node", "root")
        levels.append(roots)
        edges = lookup_by_foreign_key(edges, "node", roots, "node", one_root="root")
        edges = lookup_by_foreign_key(edges, "parent", roots, "node", other_root="root")
        edges = normalise_edges(edges, "one_root", "other_root")

    labels = levels.pop() if levels else edges.toDF("node", "root")
    for level in reversed(levels):
        merged = lookup_by_foreign_key(level, "root", labels, "node", final="root")
        labels = merged.select("node", coalesce("final", "root").alias("root"))
    return labels.toDF("node", "component")
