"""Tests for shuffle volume and edge-case handling in album track suggestions."""

from __future__ import annotations

import pytest

from playlist_engine.operators.groups import top_k
from playlist_engine.plans.playlists import expansion
from playlist_engine.plans.playlists.expansion import suggest_album_tracks
from tests.support import album, assert_matches_sql, entries, document_row, track


def test_explodes_only_top_tracks_and_ranks_without_track_ids(
    scattered, data_dir_of, monkeypatch
):
    album_tracks = {f"a{a}": [f"t{a}-{n}" for n in range(12)] for a in range(15)}
    track_ids = [key for keys in album_tracks.values() for key in keys]
    data_dir = data_dir_of(
        playlist_entries=entries(
            "p", [track(keys[0], album_id) for album_id, keys in album_tracks.items()]
        ),
        album_docs=[
            document_row(album(album_id, keys))
            for album_id, keys in album_tracks.items()
        ],
        track_docs=[
            document_row(track(key, popularity=n * 7 % 50))
            for n, key in enumerate(track_ids)
        ],
    )
    top_k_inputs = []

    def spy_top_k(df, *args):
        top_k_inputs.append(df)
        return top_k(df, *args)

    monkeypatch.setattr(expansion, "top_k", spy_top_k)
    result_df = suggest_album_tracks(scattered, data_dir)
    assert (
        assert_matches_sql(suggest_album_tracks, result_df, data_dir)
        == top_k_inputs[-1].count()
        == 10
    )
    assert not any("track_id" in df.schema.simpleString() for df in top_k_inputs)


@pytest.mark.parametrize("reissues", [2, 12])
def test_handles_nulls_duplicates_and_albums_with_identical_tracks(
    scattered, data_dir_of, reissues
):
    scores = {
        "hit": 2**63 - 1,
        "flop": -(2**63),
        "": 0,
        "😀": None,
        "￮": None,
        "b-side": 0,
    }
    scores |= {f"t{n}": n % 3 for n in range(12)}
    album_tracks = {f"single{n}": ["hit", "b-side"] for n in range(reissues)}
    album_tracks["odd"] = ["flop", "", "", "😀", "￮", None, "unknown"]
    album_tracks["long"] = ["b-side", *[f"t{n}" for n in range(12)]]
    null_id_tracks = [track(None, album_id) for album_id in album_tracks]
    data_dir = data_dir_of(
        playlist_entries=[
            *entries("holds none", null_id_tracks * 2),
            *entries(
                "holds some", [*null_id_tracks, "hit", "hit", track("t2", "odd"), None]
            ),
            *entries("", [track(None, "odd"), track("t0", "unknown")]),
            *entries(
                "holds all", [track("hit", "single0"), track("b-side", "single1")]
            ),
        ],
        album_docs=[
            document_row(album(album_id, keys))
            for album_id, keys in [*album_tracks.items(), (None, ["t0"])]
        ],
        track_docs=[
            document_row(track(key, popularity=score, name=key))
            for key, score in [("😀", 99), (None, 99), *scores.items(), *scores.items()]
        ],
    )
    result_df = suggest_album_tracks(scattered, data_dir)
    assert assert_matches_sql(suggest_album_tracks, result_df, data_dir) == 24
