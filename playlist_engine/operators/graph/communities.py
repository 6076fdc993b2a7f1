"""Parallel Louvain-style community detection by greedy multi-level modularity optimization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.graph.contraction import resolve_final_groups
from playlist_engine.operators.joins import broadcast_if_small, skew_join
from playlist_engine.session import (
    materialize,
    materialize_as_table,
    materialize_measured,
)

LEVELS_PER_TABLE = 4


def modularity_communities(
    nodes: DataFrame, edges: DataFrame, min_gain: float = 0.02
) -> tuple[DataFrame, float]:
    """Return each `node` with its community's `group_id` and `group_size`, and the final modularity.

    `edges` lists each undirected edge once, with a `weight`. At each level, all groups in parallel
    select the neighbor with the highest modularity gain as their merge target, and the graph is
    contracted accordingly. Iteration stops when a level's estimated or actual gain is below
    `min_gain`. A level that does not improve modularity is rolled back.
    """
    symmetric_edges = edges.unionByName(
        edges.selectExpr("dst AS src", "src AS dst", "weight")
    )
    edges, edge_metrics = materialize_measured(
        symmetric_edges, weight=F.sum("weight"), edges=F.count("*")
    )
    max_groups = edge_metrics["edges"]
    best_modularity = -1.0
    levels: list[DataFrame] = []
    while True:
        merge_targets, metrics = materialize_measured(
            _select_merge_targets(edges, edge_metrics["weight"] or 1, max_groups),
            groups=F.count("*"),
            modularity=F.expr("coalesce(sum(modularity), 0)"),
            promised=F.expr("coalesce(sum(gain), 0)"),
        )
        if metrics["modularity"] <= best_modularity:
            return resolve_final_groups(nodes, levels[:-1]), best_modularity
        if min(metrics["modularity"] - best_modularity, metrics["promised"]) < min_gain:
            return resolve_final_groups(nodes, levels), metrics["modularity"]
        max_groups = metrics["groups"]
        best_modularity = metrics["modularity"]
        levels.append(materialize(_resolve_merge_targets(merge_targets, max_groups)))
        edges = _contract_edges(edges, broadcast_if_small(levels[-1], max_groups))
        # A checkpoint inherits Spark's size estimate, whose digit count multiplies with each level's
        # joins until planning stalls. Writing a table resets the estimate to the actual size.
        materialize_fn = (
            materialize if len(levels) % LEVELS_PER_TABLE else materialize_as_table
        )
        edges = materialize_fn(edges)


def _select_merge_targets(edges: DataFrame, total: float, max_groups: int) -> DataFrame:
    """Return each group's `modularity` contribution, best merge target (`pick`) and its `gain`.

    A group with no positive gain targets itself.
    """
    degrees = broadcast_if_small(
        edges.groupBy("src").agg(F.sum("weight") / total), max_groups
    )
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, degrees.toDF(endpoint, f"{endpoint}_share"), endpoint)
    return (
        edges.withColumn("share", F.col("weight") / total)
        .withColumn(
            "gain",
            F.expr("IF(src = dst, 0, greatest(share - src_share * dst_share, 0))"),
        )
        # Break ties by edge hash. By ID, each group in a chain could pick the next, with no mutual pair.
        .withColumn("lot", F.expr("xxhash64(least(src, dst), greatest(src, dst))"))
        .groupBy(F.expr("src AS node"))
        .agg(
            F.expr(
                "sum(IF(src = dst, share, 0)) - pow(max(src_share), 2) AS modularity"
            ),
            F.expr("max_by(IF(gain > 0, dst, src), (gain, lot)) AS pick"),
            F.expr("max(gain) AS gain"),
        )
    )


def _resolve_merge_targets(merge_targets: DataFrame, groups: int) -> DataFrame:
    """Map each group to its target's target. Mutual targets resolve to the smaller of the two."""
    paths = merge_targets.selectExpr("node", "pick AS first")
    next_hops = broadcast_if_small(paths, groups)
    paths = skew_join(paths, next_hops.toDF("first", "second"), "first")
    paths = skew_join(paths, next_hops.toDF("second", "third"), "second")
    return paths.selectExpr(
        "node", "IF(third = first, least(first, second), second) AS leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = skew_join(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    return (
        edges.groupBy("src_leader", "dst_leader")
        .sum("weight")
        .toDF("src", "dst", "weight")
    )
