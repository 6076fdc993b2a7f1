"""Breadth-first search in an undirected graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.graph.propagation import STEPS_PER_CHECKPOINT, propagate
from playlist_engine.operators.joins import broadcast_if_small, skew_join
from playlist_engine.reporting import log_metrics
from playlist_engine.session import materialize_and_count, materialize_measured

_MIN_HOPS_EXPR = "min(hops + length) AS hops, min(length) = 1 AS is_new"


def hop_counts(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return each reachable `node` with its minimum `hops` from any source, with no depth limit.

    Each step is one join and one aggregation. A zero-length self-loop on every node carries known
    distances forward, which avoids joining a separate table of visited nodes. Settled nodes and
    their edges are pruned at each checkpoint, so a long tail of small frontiers is cheap.
    """
    source_nodes = source_nodes.toDF("src")
    active_edges = edges.select("src", "dst").union(source_nodes.select("src", "src"))
    active_edges, edge_count = materialize_and_count(
        active_edges.selectExpr(
            "stack(4, src, dst, 1, dst, src, 1, src, src, 0, dst, dst, 0) AS (src, dst, length)"
        ).distinct()
    )
    distances = source_nodes.selectExpr(
        "src AS node", "0 AS hops", "true AS is_new"
    ).distinct()
    settled_distances, edge_counts = [], [edge_count]
    while True:
        hinted_edges = broadcast_if_small(active_edges, edge_count)
        # An edge spans at most one BFS level, so earlier levels can never be revisited.
        is_settled = F.col("hops") < len(edge_counts) * STEPS_PER_CHECKPOINT - 1
        distances, metrics = materialize_measured(
            propagate(
                hinted_edges, distances, _MIN_HOPS_EXPR, along="is_new OR length = 0"
            ),
            frontier=F.count_if("is_new"),
            behind=F.count_if(is_settled),
        )
        if not metrics["frontier"]:
            log_metrics("hops", {"moves_at_checkpoints": edge_counts})
            return reduce(DataFrame.union, settled_distances, distances).select(
                "node", "hops"
            )
        settled_distances.append(distances.filter(is_settled))
        distances = distances.filter(~is_settled)
        settled_nodes = broadcast_if_small(
            settled_distances[-1].selectExpr("node AS src"), metrics["behind"]
        )
        active_edges, edge_count = materialize_and_count(
            skew_join(active_edges, settled_nodes, "src", "left_anti")
        )
        edge_counts.append(edge_count)
