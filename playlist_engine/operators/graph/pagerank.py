"""Weighted PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.graph.propagation import propagate
from playlist_engine.operators.joins import skew_join
from playlist_engine.session import materialize_as_table, materialize_measured

_NEXT_RANK_EXPR = (
    "1 + sum(rank * share) AS rank, max(IF(src = dst, rank, 0)) AS rank_before"
)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each `node` with its `rank`, normalized to a mean of 1.

    `edges` must have a `weight` and contain no duplicates or self-loops. Dangling nodes distribute
    their rank across all nodes. That only rescales the solution of rank = 1 + damping * incoming,
    so this simpler system is iterated and normalized at the end. Once an iteration changes no rank
    by more than r, every rank has a relative error of at most r.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    transitions = materialize_as_table(
        _compute_transition_weights(nodes, edges, damping)
    )
    ranks = transitions.filter("src = dst").selectExpr("src AS node", "1D AS rank")
    while True:
        ranks, metrics = materialize_measured(
            propagate(transitions, ranks, _NEXT_RANK_EXPR),
            largest_move=F.expr("coalesce(max(rank - rank_before), 0)"),
            mean=F.expr("coalesce(avg(rank), 1)"),
        )
        if metrics["largest_move"] <= tolerance / (1 + tolerance):
            return ranks.select("node", (F.col("rank") / metrics["mean"]).alias("rank"))


def _compute_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute damped transition weights. Zero-weight self-loops retain every node in each step."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (F.col("weight") / F.col("outgoing") * damping).alias("share")
    self_loops = nodes.toDF("src").selectExpr("src", "src AS dst", "0D AS share")
    return (
        skew_join(edges, out_weights, "src")
        .select("src", "dst", transition_weight)
        .union(self_loops)
    )
