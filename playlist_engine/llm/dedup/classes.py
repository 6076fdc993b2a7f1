"""Cluster near-duplicate documents into connected components.

Two texts share an edge if the Jaccard similarity of their word shingles meets the threshold.
Identical sets are deduplicated first. LSH banding then generates candidates, with a false negative
rate of 1 in 100,000 at the threshold. Buckets are uncapped, and every edge is verified on full sets.

Documents require an integer `doc_id` and `text`. Rows with a null id, null text or no words are
never matched. Text is never truncated. Rows that share an id are treated as one document, which
can match on any of their texts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlist_engine.llm.dedup.sketches import LshBanding, shingle_set, sketch_summary
from playlist_engine.llm.dedup.verification import (
    verify_pivot_pairs,
    find_cross_cluster_edges,
)
from playlist_engine.llm.expressions import add_struct_fields
from playlist_engine.operators.counted import CountedDataFrame
from playlist_engine.operators.graph.components import connected_components
from playlist_engine.operators.joins import broadcast_if_small
from playlist_engine.session import materialize, materialize_measured

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` (the cluster's min id) and `kept` per row."""
    banding = LshBanding.for_threshold(threshold)
    exact_threshold = Fraction(f"{threshold:.6f}")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    summary = sketch_summary(F.col("text"), shingle_words, banding)
    sketches = materialize(add_struct_fields(texts, summary).drop("text"))

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    members = CountedDataFrame.of(_get_bucket_members(valid_sketches)).rows
    candidates = CountedDataFrame.of(members.select("doc_id").distinct())
    shingle_sets = materialize(
        candidates.joined_to(texts, "doc_id", "left_semi")
        .distinct()
        .select("doc_id", shingle_set(F.col("text"), shingle_words).alias("shingles"))
        .withColumn("set_hash", F.xxhash64("shingles"))
    ).filter(F.size("shingles") > 0)

    initial_clusters = _build_clusters(
        candidates.rows, verify_pivot_pairs(members, shingle_sets, exact_threshold)
    )
    identical_edges = CountedDataFrame.of(_link_identical_sets(valid_sketches)).rows
    cross_edges = CountedDataFrame.of(
        find_cross_cluster_edges(
            members, shingle_sets, initial_clusters, exact_threshold
        )
    ).rows
    edges = identical_edges.union(cross_edges).union(
        initial_clusters.rows.filter("doc_id <> class_id")
    )
    clusters = _build_clusters(
        edges.select(F.explode(F.array("src", "dst"))).distinct(), edges
    )
    component_id = F.coalesce("class_id", "doc_id")
    return clusters.joined_to(
        sketches.select("doc_id", "n_shingles"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep each cluster's lowest-id document unchanged, deduplicated on `doc_id` and `text`."""
    duplicate_ids, stats = materialize_measured(
        cluster_near_duplicates(documents, threshold, shingle_words)
        .groupBy(F.col("doc_id").alias("exception"))
        .agg(F.every("kept").alias("is_repeat"), F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT is_repeat"),
        ids=F.count("*"),
        repeats=F.count_if("is_repeat"),
    )

    def join_documents(ids: DataFrame, how: str) -> DataFrame:
        join_condition = documents["doc_id"] == ids["exception"]
        return documents.join(
            broadcast_if_small(ids, stats["ids"]), join_condition, how
        )

    unique_docs = join_documents(duplicate_ids, "left_anti")
    if not stats["repeats"]:
        return unique_docs
    repeated_docs = join_documents(duplicate_ids.filter("is_repeat"), "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_clusters(ids: DataFrame, edges: DataFrame) -> CountedDataFrame:
    components = connected_components(ids, edges)
    return CountedDataFrame.of(
        components.selectExpr("node AS doc_id", "group_id AS class_id")
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("copies")
    )
    source_nodes = sketches.selectExpr("fingerprint", "doc_id AS src")
    duplicate_groups = CountedDataFrame.of(groups.filter("copies > 1"))
    return duplicate_groups.joined_to(source_nodes, "fingerprint").select("src", "dst")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one document per distinct set in each non-singleton `bucket`, with its `pivot`.

    The pivot is the member with the largest total size across its buckets. In a group of edited
    copies, it is the closest to the original and therefore the most likely to match the others.
    """
    distinct_sketches = materialize(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    assignments = distinct_sketches.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = assignments.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    shared_buckets = CountedDataFrame.of(bucket_sizes.filter("bucket_size > 1"))
    members = CountedDataFrame.of(shared_buckets.joined_to(assignments, "bucket")).rows
    pivots = (
        members.withColumn(
            "company", F.sum("bucket_size").over(Window.partitionBy("doc_id"))
        )
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"))
    )
    return CountedDataFrame.of(pivots).joined_to(members, "bucket")
