"""Tests for grouping versions of the same song."""

from __future__ import annotations

from playlist_engine.plans.tracks.recordings import (
    duplicate_recordings,
    match_track_versions,
    assign_track_works,
)
from tests.support import assert_rows, collect_rows, document_row, track


def test_versions_are_grouped_across_titles_durations_and_credits(scattered, table_of):
    works = {
        "a": [
            ("Café Noir", ["ada"]),
            ("CAFE  NOIR - 2011 Remaster", [None, "ada"]),
            ("Café Noir (Live)", ["bo", "ada", "guest"]),
            ("Café Noir [Short Edit]", ["bo"]),
        ],
        "b": [("Café Noir", ["cy", "guest"])],
        "c": [("Café Noir, Pt. 2", ["ada"])],
        "d": [("Café Noir", [])],
        "e": [("Unique", ["ada"]), ("Unique (Live)", [])],
        "f": [(None, ["ada"])],
        "g": [("", ["ada"])],
        "h": [("", ["ada"])],
    }
    documents = [
        document_row(
            track(f"{work}{n}", artists=artists, name=name, duration_ms=60_000 * n)
        )
        for work, versions in works.items()
        for n, (name, artists) in enumerate(versions)
    ]
    grouped_df = assign_track_works(table_of("track_docs", documents))
    assert_rows(
        grouped_df.select("track_id", "work_id", "versions"),
        [
            (row["id"], f"{row['id'][0]}0", len(works[row["id"][0]]))
            for row in documents
        ],
    )


def test_tagged_versions_are_matched_and_duplicates_share_work_id(spark, sample_dir):
    works_df = match_track_versions(spark, sample_dir)
    rows = collect_rows(works_df, "track_id", "work_id", "version", "versions")
    tagged_group_sizes = [size for _, _, version_tag, size in rows if version_tag]
    assert sum(size > 1 for size in tagged_group_sizes) > 0.9 * len(tagged_group_sizes)
    work_by_track = {track_id: work_id for track_id, work_id, _, _ in rows}
    assert len(work_by_track) == len(rows)
    duplicates = collect_rows(duplicate_recordings(spark, sample_dir))
    assert all(
        work_by_track[track_id] == work_by_track[canonical_id]
        for track_id, canonical_id, _ in duplicates
    )
