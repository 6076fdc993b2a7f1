"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.graph.contraction import resolve_final_groups
from playlist_engine.schemas import struct
from playlist_engine.session import materialize_measured, register_library_by_value


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its connected component's `group_id` and `group_size`.

    `nodes` must be a single column of distinct nodes. At each level, edges are partitioned by the
    endpoint with the lower random rank, and each task contracts its partition into star graphs. A
    node that appears in several partitions links their centers, and those links become the next
    level's edges. The graph shrinks by a constant factor regardless of topology, and a high-degree
    node's edges are split across tasks like any skewed partition.
    """
    register_library_by_value()
    node_type = edges.schema["src"].dataType
    levels: list[CountedDataFrame] = []
    while True:
        local_components = _partition_by_random_rank(
            edges, seed=len(levels)
        ).mapInArrow(_find_local_components, struct(node=node_type, centre=node_type))
        # A node has at most one root (`centre`) per task, which bounds the collected set.
        roots, metrics = materialize_measured(
            local_components.groupBy("node").agg(
                F.expr("sort_array(collect_set(centre)) AS centres")
            ),
            links=F.expr("sum(array_size(centres) - 1)"),
            nodes=F.count("*"),
        )
        roots, node_count = CountedDataFrame.of_stored(roots, metrics["nodes"])
        levels.append(
            CountedDataFrame(
                roots.selectExpr("node", "centres[0] AS leader"), node_count
            )
        )
        if not metrics["links"]:
            return resolve_final_groups(
                nodes, [level.rows for level in levels], levels[0].count
            )
        edges = roots.selectExpr("centres[0] AS src", "explode(centres) AS dst")


def _partition_by_random_rank(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.filter("src <> dst").selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    return ranked_edges.withColumn("first", F.least("src_rank", "dst_rank")).hint(
        "rebalance", "first"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node of its local connected component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    ranks = np.concatenate([edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()])
    nodes = endpoints.take(np.argsort(ranks)).unique()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        lower, higher = np.sort([parent[src], parent[dst]], axis=0)
        np.minimum.at(parent, higher, lower)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "centre": nodes.take(parent)})
