"""Test track embeddings trained in blocks of related passages (playlist windows)."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from playlist_engine.learning import embeddings
from playlist_engine.operators import locality
from tests.support import entries, collect_rows


def make_clustered_playlists(num_clusters: int) -> dict[str, list[str]]:
    """Generate 30 playlists per cluster of 40 tracks, with one hit track in every playlist."""
    rng = Random(2)
    return {
        f"p{n}": [
            "hit",
            *[f"t{n % num_clusters}-{i}" for i in rng.choices(range(40), k=12)],
        ]
        for n in range(30 * num_clusters)
    }


def make_playlist_entries(playlists: dict[str, list]) -> list[dict]:
    return [
        row
        for playlist_id, tracks in playlists.items()
        for row in entries(playlist_id, tracks)
    ]


def test_few_vectors_are_replicated_across_blocks(table_of, monkeypatch):
    monkeypatch.setattr(locality, "MEMBERS_PER_BLOCK", 2000)
    entries_df = table_of(
        "playlist_entries", make_playlist_entries(make_clustered_playlists(60))
    )
    partitioning = embeddings.partition_passages(entries_df)
    passages_df = entries_df.selectExpr("playlist_id", "0L AS passage", "item.id")
    assignments = collect_rows(partitioning.deal(passages_df), "block", "id")
    assert len(assignments) == 60 * 30 * 13 and partitioning.blocks == 12
    assert len(set(assignments)) < 1.2 * len({track_id for _, track_id in assignments})
    assert max(Counter(block for block, _ in assignments).values()) < 3 * 2000


@pytest.mark.parametrize("members_per_block, dimensions", [(300, 70), (400_000, 8)])
def test_embeddings_match_reference_random_walk_for_any_block_size(
    table_of, monkeypatch, members_per_block, dimensions
):
    monkeypatch.setattr(locality, "MEMBERS_PER_BLOCK", members_per_block)
    playlists = make_clustered_playlists(4) | {"alone": ["only here", None]}
    playlists["long"] = [f"t{n % 4}-{n // 4}" for n in range(170)]
    entries_df = table_of("playlist_entries", make_playlist_entries(playlists))
    passages = defaultdict(set)
    for playlist_id, tracks in playlists.items():
        for position, track_id in enumerate(tracks):
            for passage in (position // 50, max(position // 50 - 1, 0)):
                passages[playlist_id, passage].add(track_id)
    bit_exprs = [
        f"getbit(xxhash64(id, {n // 64}), {n % 64})" for n in range(dimensions)
    ]
    track_ids_df = entries_df.select("item.id").dropna()
    signatures = dict(
        collect_rows(track_ids_df.selectExpr("id", f"array({', '.join(bit_exprs)})"))
    )
    incidence = np.array(
        [[key in passage for key in signatures] for passage in passages.values()]
    )
    transition = (
        0.5
        * (incidence / incidence.sum(axis=0)).T
        @ (incidence / incidence.sum(axis=1, keepdims=True))
    )
    steps = [transition @ (np.array(list(signatures.values())) - 0.5)]
    while np.linalg.norm(steps[-1]) > 0.1 * np.linalg.norm(steps[0]):
        steps.append(transition @ steps[-1])

    actual = sorted(
        collect_rows(embeddings.train_track_embeddings(entries_df, dimensions))
    )
    expected = sorted(zip(signatures, incidence.sum(axis=0), sum(steps)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (*_, vector), (*_, expected_vector) in zip(actual, expected):
        assert vector == pytest.approx(
            expected_vector / np.linalg.norm(expected_vector), abs=1e-7
        )
