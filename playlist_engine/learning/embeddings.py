"""Track embeddings learned from playlists: tracks in similar contexts get similar vectors.

Uses iterative random projection (Chen et al., 2019). Each track is initialized with a pseudorandom
vector derived from its id. Each propagation step replaces that vector with the average centroid of
the passages (overlapping playlist windows) containing the track. The embedding is the sum of these
steps with decaying weights, i.e. a projection of the track's random walk distribution. Nothing is
sampled or collected to a single node, and the result is independent of partitioning.

Passages that share tracks are co-located in a block, and each track is owned by the block where it
occurs most often. Blocks stay in their partitions, so a step shuffles only the vectors of tracks
replicated across blocks.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlist_engine.functions.fields import ColumnOrName
from playlist_engine.learning.block_walk import BlockWalk, pack_block
from playlist_engine.learning.recommendations import split_pairs
from playlist_engine.operators.joins import skew_join
from playlist_engine.operators.locality import BlockAssignment
from playlist_engine.reporting import log_metrics
from playlist_engine.session import (
    materialize,
    materialize_measured,
    register_library_by_value,
)
from playlist_engine.sources.tables import read_table

# Passages are twice this size with 50% overlap, so entries within this distance always co-occur.
CONTEXT_WINDOW_SIZE = 50
DECAY_FACTOR = 0.5

# Stop iterating once a step's norm drops to this fraction of the first step's norm.
TOLERANCE = 0.1

_PASSAGE_KEYS = ["playlist_id", "passage"]


def train_track_embeddings(
    entries: DataFrame, dimensions: int = 32, assignment: BlockAssignment | None = None
) -> DataFrame:
    """Return a unit-length `embedding` and a `passages` count for every track in a playlist.

    To avoid recomputing the block assignment, pass an `assignment` built by `partition_passages`
    from these entries or a superset of them.
    """
    assignment = assignment or partition_passages(entries)
    memberships = _build_block_memberships(assignment.deal(_passages(entries)))
    vectors = _propagate_vectors(memberships, assignment.blocks, dimensions)
    embedding = _l2_normalize("walk").cast("array<float>").alias("embedding")
    return vectors.select("track_id", "passages", embedding)


def partition_passages(entries: DataFrame) -> BlockAssignment:
    """Assign the passages of the given playlist entries to blocks."""
    return BlockAssignment.of(_passages(entries), _PASSAGE_KEYS, "track_id")


def evaluate_embeddings(
    entries: DataFrame, dimensions: int = 32, assignment: BlockAssignment | None = None
) -> dict[str, float | None]:
    """Train on 90% of the playlist-track pairs and evaluate on the held-out 10%.

    The metric is the mean cosine similarity between a held-out track and the centroid of its
    playlist's training tracks. The same metric for a random track is reported as a baseline.
    """
    pairs = split_pairs(entries)
    join_keys = ["playlist_id", "track_id"]
    held_out = pairs.filter("is_held_out").select(*join_keys)
    training = entries.withColumn("track_id", F.col("item.id")).join(
        held_out, join_keys, "left_anti"
    )
    centroid = F.expr(
        f"array({', '.join(f'avg(embedding[{n}])' for n in range(dimensions))})"
    )
    vectors = train_track_embeddings(training, dimensions, assignment)
    vectors, global_stats = materialize_measured(vectors, mean=centroid)
    playlist_vectors = (
        skew_join(pairs.filter("NOT is_held_out"), vectors, "track_id")
        .groupBy("playlist_id")
        .agg(centroid.alias("taste"))
        .withColumn("taste", _l2_normalize("taste"))
    )
    mean_vector = F.lit([value or 0.0 for value in global_stats["mean"]])
    metrics = skew_join(
        skew_join(held_out, vectors, "track_id"), playlist_vectors, "playlist_id"
    ).agg(
        F.count("*").alias("held_out_pairs"),
        F.avg(_dot("taste", "embedding")).alias("held_out_cosine"),
        F.avg(_dot("taste", mean_vector)).alias("random_track_cosine"),
    )
    return metrics.first().asDict()


def find_nearest_tracks(vectors: DataFrame, track_id: str, k: int = 10) -> DataFrame:
    """Return the k tracks nearest to the given track by cosine similarity."""
    query_vector = (
        vectors.filter(F.col("track_id") == track_id).select("embedding").scalar()
    )
    return (
        vectors.filter(F.col("track_id") != track_id)
        .withColumn("wanted", query_vector)
        .select("track_id", _dot("embedding", "wanted").alias("similarity"))
        .filter("similarity IS NOT NULL")
        .orderBy(F.desc("similarity"), "track_id")
        .limit(k)
    )


def _passages(entries: DataFrame) -> DataFrame:
    """Return the tracks in each (`playlist_id`, `passage`), including duplicates."""
    bucket = f"entry_pos div {CONTEXT_WINDOW_SIZE}"
    passage = f"explode(array_distinct(array({bucket}, greatest({bucket} - 1, 0)))) AS passage"
    valid_entries = entries.selectExpr(
        "playlist_id", "entry_pos", "item.id AS track_id"
    ).dropna()
    return valid_entries.selectExpr("playlist_id", passage, "track_id")


def _build_block_memberships(assigned_passages: DataFrame) -> DataFrame:
    """Return one row per `block` and track with its passage membership and routing columns.

    `numbers` holds the block-local passage indices, `home` the owner block, and `passages` the
    track's total passage count. In the owner's row, `hosts` lists the blocks that hold replicas.
    """
    passage_index = (
        F.dense_rank().over(Window.partitionBy("block").orderBy(*_PASSAGE_KEYS)) - 1
    )
    memberships = materialize(
        assigned_passages.withColumn("number", passage_index)
        .groupBy("block", "track_id")
        .agg(F.collect_set("number").alias("numbers"))
    )
    # Break ties by hash to avoid skewing ownership towards the highest-numbered blocks.
    track_routing = memberships.groupBy("track_id").agg(
        F.expr(
            "max_by(block, (array_size(numbers), hash(track_id, block), block)) AS home"
        ),
        F.expr("sum(array_size(numbers)) AS passages"),
        F.collect_list("block").alias("hosts"),
    )
    replica_blocks = F.expr("IF(block = home, array_remove(hosts, home), array())")
    return skew_join(memberships, track_routing, "track_id").withColumn(
        "hosts", replica_blocks
    )


def _propagate_vectors(
    memberships: DataFrame, num_blocks: int, dimensions: int
) -> DataFrame:
    """Return each track's `passages` count and `walk` vector, the sum of its propagation steps.

    Co-partitioned RDDs are unioned and grouped without a shuffle, so each message is shuffled once.
    """
    register_library_by_value()
    hashes = [
        F.xxhash64("track_id", F.lit(seed)) for seed in range(ceil(dimensions / 64))
    ]
    packed = (
        memberships.repartitionById(num_blocks, "block")
        .withColumn("signature", F.array(*hashes))
        .groupBy("block")
        .applyInArrow(pack_block, "block INT, packed BINARY")
    )
    messages = packed.rdd.map(lambda row: (row.block, (0, *row))).partitionBy(
        num_blocks
    )
    squared_norms = []
    for exchanges in count():
        replay = partial(
            BlockWalk, exchanges=exchanges, dimensions=dimensions, fading=DECAY_FACTOR
        )
        walks = messages.groupByKey(num_blocks).values().map(replay)
        if exchanges % 2:
            squared_norms.append(walks.map(BlockWalk.step_size).sum())
            if squared_norms[-1] <= TOLERANCE**2 * squared_norms[0]:
                break
        messages = messages.union(
            walks.flatMap(BlockWalk.letters).partitionBy(num_blocks)
        )
    schema = memberships.selectExpr(
        "track_id", "0L AS passages", "array(0D) AS walk"
    ).schema
    rows = walks.flatMap(BlockWalk.rows)
    return materialize(
        memberships.sparkSession.createDataFrame(rows, schema, verifySchema=False)
    )


def _l2_normalize(vector: ColumnOrName) -> Column:
    norms = F.array_repeat(F.sqrt(_dot(vector, vector)), F.array_size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.zeroifnull(F.try_divide(x, norm))
    )


def _dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def track_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 32,
    skip_evaluation: bool = False,
) -> DataFrame:
    """Train track embeddings from playlist co-occurrence for similarity search."""
    entries = read_table(spark, data_dir, "playlist_entries")
    assignment = partition_passages(entries)
    if not skip_evaluation:
        log_metrics(
            "track embeddings", evaluate_embeddings(entries, dimensions, assignment)
        )
    return train_track_embeddings(entries, dimensions, assignment)
