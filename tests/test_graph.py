"""Tests for graph algorithms and the artist network jobs that have no equivalent SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from playlist_engine.operators.graph import communities
from playlist_engine.operators.graph import propagation
from playlist_engine.operators.graph.components import connected_components
from playlist_engine.operators.graph.hops import hop_counts
from playlist_engine.plans.artists.network import artist_communities, artist_influence
from tests.support import (
    SKEW_JOIN_SETTINGS,
    assert_rows,
    get_final_plan,
    collect_rows,
    settings,
    read_table_rows,
)


def read_track_artist_ids(data_dir: str) -> list[list]:
    """Return the credited artist IDs from the latest record for each track."""
    rows = sorted(
        read_table_rows(data_dir, "track_docs"), key=itemgetter("fetched_at", "doc_id")
    )
    latest = {row["id"]: row["artists"] for row in rows if row["id"] is not None}
    return [
        [artist and artist["id"] for artist in artists or []]
        for artists in latest.values()
    ]


def test_connected_components_of_long_path_star_clique_and_isolated_nodes(scattered):
    nodes = [f"n{n}" for n in Random(0).sample(range(900), 900)]
    path = nodes[:500]
    star = nodes[500:880]
    clique = nodes[880:897]
    isolated = nodes[897:]
    edges = [
        *pairwise(path),
        *[(leaf, star[0]) for leaf in star],
        *permutations(clique, 2),
    ]
    result = connected_components(
        scattered.createDataFrame(zip(nodes), "name STRING"),
        scattered.createDataFrame(
            [*edges, (isolated[0], None)], "src STRING, dst STRING"
        ),
    )
    components = [path, star, clique, *zip(isolated)]
    assert_rows(result, [(node, min(c), len(c)) for c in components for node in c])


def test_hop_counts_traverse_ring_in_both_directions_across_checkpoints(
    spark, reported
):
    ring = [(n, (n + 1) % 35) for n in range(35)]
    edges = spark.createDataFrame([*ring, *ring, (70, 71)], "src INT, dst INT")
    hops = hop_counts(edges, spark.createDataFrame([(0,), (99,)], "node INT"))
    assert_rows(hops, [(99, 0), *[(n, min(n, 35 - n)) for n in range(35)]])
    initial_edge_count, remaining_edge_count = reported("hops")["moves_at_checkpoints"]
    assert remaining_edge_count < 0.6 * initial_edge_count


def test_propagation_uses_skew_join_for_high_degree_node(spark):
    edge_ids = spark.range(60_000, numPartitions=6)
    edges = edge_ids.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS src", "xxhash64(id) AS dst"
    )
    state = spark.range(1000).selectExpr("id AS node", "1 AS value")
    with settings(spark, SKEW_JOIN_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(propagation, "STEPS_PER_CHECKPOINT", 1)
        assert "skew=true" in get_final_plan(
            propagation.propagate(edges, state, "sum(value) AS value")
        )


@pytest.mark.parametrize("marked", [False, True])
def test_propagation_broadcasts_edges_only_when_hinted(spark, monkeypatch, marked):
    monkeypatch.setattr(propagation, "STEPS_PER_CHECKPOINT", 3)
    ring = spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    state = spark.range(50).selectExpr("id AS node", "id AS value")
    edges = ring.hint("broadcast") if marked else ring
    result = propagation.propagate(edges, state, "sum(value) AS value")
    plan = get_final_plan(result)
    assert ("Broadcast" in plan) == marked and "BuildRight" not in plan
    assert_rows(result, [((n + 3) % 50, n) for n in range(50)])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_artist_influence_is_within_one_percent_of_exact_pagerank(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    track_artists = read_track_artist_ids(data_dir)
    artists = sorted({artist for ids in track_artists for artist in ids} - {None})
    weights = np.zeros((len(artists), len(artists)))
    for lead, *guests in filter(None, track_artists):
        for guest in set(guests) - {lead, None} if lead is not None else ():
            weights[artists.index(guest), artists.index(lead)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(artists)) - 0.85 * weights / weights.sum(axis=0)
    exact = dict(
        zip(artists, np.linalg.solve(coefficients, np.full(len(artists), 0.15)))
    )
    assert dict(collect_rows(artist_influence(spark, data_dir))) == pytest.approx(
        exact, rel=0.01
    )


def test_community_detection_recovers_ring_of_cliques(scattered, monkeypatch):
    monkeypatch.setattr(communities, "LEVELS_PER_TABLE", 1)
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    clique_edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    bridges = [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    result, modularity = communities.modularity_communities(
        scattered.range(31),
        scattered.createDataFrame(
            clique_edges + bridges, "src BIGINT, dst BIGINT, weight BIGINT"
        ),
    )
    assert_rows(
        result,
        [(30, 30, 1), *[(n, clique[0], 6) for clique in cliques for n in clique]],
    )
    assert modularity == pytest.approx(45 / 46 - 1 / 5)


def test_community_detection_reaches_high_modularity_on_uniformly_weighted_path(spark):
    edges = spark.range(599).selectExpr("id AS src", "id + 1 AS dst", "1L AS weight")
    _, modularity = communities.modularity_communities(spark.range(600), edges)
    assert modularity > 0.85


@pytest.mark.parametrize(
    "tables, least", [("large_sample_dir", 0.85), ("odd_dir", 0.2)]
)
def test_artist_communities_match_reported_modularity(
    spark, request, reported, tables, least
):
    data_dir = request.getfixturevalue(tables)
    track_artists = [set(ids) - {None} for ids in read_track_artist_ids(data_dir)]
    rows = collect_rows(artist_communities(spark, data_dir))
    members = defaultdict(list)
    for artist, community, _ in rows:
        members[community].append(artist)
    assert sorted(artist for artist, _, _ in rows) == sorted(
        set().union(*track_artists)
    )
    assert all((c, size) == (min(members[c]), len(members[c])) for _, c, size in rows)

    labels = {artist: community for artist, community, _ in rows}
    edges = [
        (labels[a], labels[b]) for ids in track_artists for a, b in permutations(ids, 2)
    ]
    null_model = sum(
        (count / len(edges)) ** 2 for count in Counter(a for a, _ in edges).values()
    )
    modularity = sum(a == b for a, b in edges) / len(edges) - null_model
    assert modularity > least
    assert reported("artist communities")["modularity"] == pytest.approx(modularity)
