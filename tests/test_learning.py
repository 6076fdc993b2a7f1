"""Tests for model quality on held-out data, data leakage and edge cases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlist_engine.learning import embeddings, recommendations
from playlist_engine.learning.album_type import (
    ALBUM_TYPES,
    classify_album_type,
    classify_albums,
)
from playlist_engine.learning.popularity_model import (
    estimate_popularity,
    predict_track_popularity,
)
from playlist_engine.learning.recommendations import (
    select_top_candidates,
    recommend_most_popular,
    recommend_and_evaluate,
    recommend_playlist_tracks,
)
from playlist_engine.learning.segments import (
    FEATURE_COLUMNS,
    cluster_playlists,
    segment_playlists,
)
from playlist_engine.sources.tables import read_table
from tests.support import (
    SKEW_JOIN_SETTINGS,
    album,
    assert_rows,
    collect_multiset,
    entries,
    get_final_plan,
    collect_rows,
    settings,
    document_row,
    read_table_rows,
    track,
)


def read_train_test_split(data_dir: str) -> tuple[dict[str, set], set[tuple]]:
    """Return each playlist's training tracks and the held-out (playlist_id, track_id) pairs."""
    entry_ids = defaultdict(list)
    for row in read_table_rows(data_dir, "playlist_entries"):
        if row["item"] and row["item"]["id"] is not None:
            entry_ids[row["playlist_id"], row["item"]["id"]].append(row["entry_id"])
    training, held_out = defaultdict(set), set()
    for (playlist_id, track_id), ids in entry_ids.items():
        if min(ids) % 10 == 0:
            held_out.add((playlist_id, track_id))
        else:
            training[playlist_id].add(track_id)
    return training, held_out


def test_popularity_model_beats_mean_baseline_on_test_set(
    spark, large_sample_dir, reported
):
    tracks = predict_track_popularity(spark, large_sample_dir).toPandas()
    labelled = tracks[tracks.popularity.between(0, 100)]
    test = labelled[labelled.is_test]
    training = labelled[~labelled.is_test]
    rmse = np.sqrt(((test.popularity - test.predicted_popularity) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((test.popularity - training.popularity.mean()) ** 2).mean()
    )
    assert rmse < 0.6 * baseline_rmse
    assert reported("popularity model") == pytest.approx(
        {
            "training_tracks": len(training),
            "test_rmse": rmse,
            "training_mean_rmse": baseline_rmse,
        }
    )


def test_popularity_model_does_not_leak_test_labels(spark, odd_dir):
    tracks, albums = (
        read_table(spark, odd_dir, name) for name in ("track_docs", "album_docs")
    )
    relabelled = tracks.withColumn(
        "popularity", F.expr("IF(doc_id % 5 = 0, 3, popularity)")
    )
    predictions = [
        dict(
            collect_rows(
                estimate_popularity(docs, albums), "track_id", "predicted_popularity"
            )
        )
        for docs in (tracks, relabelled)
    ]
    assert predictions[0] == pytest.approx(predictions[1])
    assert len(predictions[0]) == tracks.select("id").dropna().distinct().count()
    assert all(0 <= prediction <= 100 for prediction in predictions[0].values())


def test_album_type_classifier_meets_accuracy_threshold(
    spark, large_sample_dir, reported
):
    albums = classify_album_type(spark, large_sample_dir).toPandas()
    test = albums[albums.is_test & albums.known_type.notna()]
    accuracy = (test.known_type == test.predicted_type).mean()
    assert accuracy > 0.85
    assert reported("album type model")["test_accuracy"] == pytest.approx(accuracy)
    assert albums.predicted_type.isin(ALBUM_TYPES).all()


def test_album_labels_use_majority_vote_and_training_excludes_test_set(table_of):
    raw_types = {
        "tie": ["SINGLE", "Album"],
        "most": ["album", "single", "single"],
        "odd": ["ep", None],
        "training": ["compilation"],
    }
    albums = [
        document_row(album(key), doc_id=doc_id)
        for key, doc_id in zip(raw_types, [0, 5, 10, 11])
    ]
    tracks = [
        document_row(track(f"{key}{n}", {"id": key, "album_type": album_type}))
        for key, types in raw_types.items()
        for n, album_type in enumerate(types)
    ]
    classified = classify_albums(
        table_of("album_docs", albums), table_of("track_docs", tracks)
    )
    labels = {"tie": "album", "most": "single", "odd": None, "training": "compilation"}
    assert_rows(
        classified,
        [(key, key != "training", labels[key], "compilation") for key in labels],
    )


def test_playlist_clusters_are_compact_and_converged(spark, large_sample_dir, reported):
    playlists = cluster_playlists(spark, large_sample_dir).toPandas().dropna()
    features = playlists[list(FEATURE_COLUMNS)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    segments = playlists.segment.to_numpy(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    assert distances[np.arange(len(points)), segments].sum() < 0.4 * (points**2).sum()
    sizes = [segment["size"] for segment in reported("playlist segments")["segments"]]
    assert sizes == np.bincount(segments).tolist()


def test_distinct_points_get_separate_clusters_when_fewer_than_k(table_of):
    def make_track(year):
        return track("t", {"release_date": str(year)}, popularity=40, duration_ms=1500)

    rows = [
        entries(f"p{n}", [make_track(year)])[0]
        for n, year in enumerate([1960, 1960, 1990, 2020])
    ]
    segmented = segment_playlists(table_of("playlist_entries", rows))
    assert sorted(collect_multiset(segmented, "segment").values()) == [1, 1, 2]


def test_models_handle_one_or_two_training_examples(spark, data_dir_of):
    doc = track(
        "t", {"id": "a", "release_date": "1999"}, popularity=40, duration_ms=1500
    )
    data_dir = data_dir_of(
        playlist_entries=entries("p", [doc, None])
        + entries("q", [doc])
        + entries("r", ["t"]),
        track_docs=[
            document_row(doc, doc_id=1),
            document_row(track("unscored"), doc_id=2),
        ],
    )
    assert_rows(
        cluster_playlists(spark, data_dir),
        [
            ("p", 40, 1.5, 1999, 0),
            ("q", 40, 1.5, 1999, 0),
            ("r", None, None, None, None),
        ],
    )
    predictions = predict_track_popularity(spark, data_dir)
    assert_rows(predictions, [("t", False, 40, 40), ("unscored", False, None, 40)])


@pytest.mark.parametrize("tables, lift", [("sample_dir", 1.5), ("odd_dir", 0)])
def test_recommendations_rank_unseen_tracks_without_leaking_held_out_pairs(
    spark, request, reported, tables, lift
):
    data_dir = request.getfixturevalue(tables)
    training, held_out = read_train_test_split(data_dir)
    playlist_counts = Counter(
        track_id for tracks in training.values() for track_id in tracks
    )
    ranking = sorted(
        playlist_counts, key=lambda track_id: (-playlist_counts[track_id], track_id)
    )
    rows = sorted(collect_rows(recommend_playlist_tracks(spark, data_dir)))
    baseline = set()
    for playlist_id, seen_tracks in training.items():
        candidates = [track_id for track_id in ranking if track_id not in seen_tracks]
        baseline |= {(playlist_id, track_id) for track_id in candidates[:10]}
        ranks, tracks, scores = zip(*[row[1:] for row in rows if row[0] == playlist_id])
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(tracks) & set(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
    hits = len({(row[0], row[2]) for row in rows} & held_out)
    assert hits >= lift * len(baseline & held_out)
    assert reported("recommendations") == {
        "held_out_pairs": len(held_out),
        "hits": hits,
        "most_playlisted_hits": len(baseline & held_out),
    }

    test_df = spark.createDataFrame(sorted(held_out), "playlist_id STRING, id STRING")
    entries_df = read_table(spark, data_dir, "playlist_entries").select("*", "item.id")
    assert_rows(
        recommend_and_evaluate(entries_df.join(test_df, test_df.columns, "left_anti")),
        rows,
    )


def test_select_top_candidates_matches_brute_force_ranking(spark):
    rng = Random(1)
    tracks = [f"t{n}" for n in range(90)]
    charts = {
        c: {key: rng.randint(1, 9) for key in rng.sample(tracks, 60)} for c in "abc"
    }
    playlists = {f"p{n}": set(rng.sample(tracks, n)) for n in range(1, 90, 8)}
    weights = {
        (playlist_id, chart): rng.random()
        for playlist_id in playlists
        for chart in charts
    }
    expected = []
    for playlist_id, seen_tracks in playlists.items():
        scores = {
            track_id: max(
                weights[playlist_id, c] * charts[c].get(track_id, 0) for c in charts
            )
            for track_id in set().union(*charts.values()) - seen_tracks
        }
        top_k = sorted((-score, track_id) for track_id, score in scores.items())[:15]
        expected += [
            (playlist_id, n, key, -score)
            for n, (score, key) in enumerate(top_k, start=1)
        ]
    rows_by_schema = {
        "chart STRING, track_id STRING, playlists INT": [
            (chart, *entry) for chart in charts for entry in charts[chart].items()
        ],
        "playlist_id STRING, chart STRING, weight DOUBLE, own INT": [
            (p, chart, weight, len(playlists[p] & charts[chart].keys()))
            for (p, chart), weight in weights.items()
        ],
        "playlist_id STRING, track_id STRING": [
            (p, key) for p in playlists for key in playlists[p]
        ],
    }
    input_dfs = [
        spark.createDataFrame(rows, schema) for schema, rows in rows_by_schema.items()
    ]
    assert_rows(select_top_candidates(*input_dfs, k=15), expected)


def test_hot_chart_pages_use_skew_join(spark):
    playlists = spark.range(30_000, numPartitions=6)
    interactions = playlists.selectExpr("id AS playlist_id", "id % 9 AS track_id")
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert re.search(
            r"skew=true.*page", get_final_plan(recommend_most_popular(interactions, 1))
        )


@pytest.mark.parametrize("playlists, tasks", [(1000, 6), (3000, 18)])
def test_shuffle_partitions_scale_with_candidate_count(
    spark, monkeypatch, playlists, tasks
):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 500)
    interactions = spark.range(playlists).selectExpr(
        "id AS playlist_id", "id % 10 AS track_id"
    )
    result = recommend_most_popular(interactions, 2)
    aggregation_subplan = get_final_plan(result).partition("partial_max(score")[2]
    assert re.search(r"Exchange hashpartitioning\(.*?(\d+)\)", aggregation_subplan)[
        1
    ] == str(tasks)
    unseen = [
        [track_id for track_id in range(3) if track_id != n % 10]
        for n in range(playlists)
    ]
    expected = [
        (n, p + 1, row[p], playlists / 10)
        for n, row in enumerate(unseen)
        for p in (0, 1)
    ]
    assert_rows(result, expected)


def test_held_out_track_embeddings_are_similar_to_their_playlists(spark, sample_dir):
    training, held_out = read_train_test_split(sample_dir)
    test_df = spark.createDataFrame(sorted(held_out), "playlist_id STRING, id STRING")
    entries_df = read_table(spark, sample_dir, "playlist_entries").select(
        "*", "item.id"
    )
    result = embeddings.train_track_embeddings(
        entries_df.join(test_df, test_df.columns, "left_anti")
    )
    vectors = {
        key: np.array(vector)
        for key, vector in collect_rows(result, "track_id", "embedding")
    }
    matrix = np.array(list(vectors.values()))
    assert vectors.keys() == set().union(*training.values())
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    percentiles = []
    for playlist_id, track_id in held_out:
        if track_id in vectors and training[playlist_id]:
            playlist_vec = sum(vectors[seen_id] for seen_id in training[playlist_id])
            percentiles.append(
                (matrix @ playlist_vec < vectors[track_id] @ playlist_vec).mean()
            )
    assert np.mean(percentiles) > 0.75


def test_embeddings_are_independent_of_partitioning_and_report_quality_metrics(
    spark, sample_dir, reported
):
    expected = dict(
        collect_rows(
            embeddings.track_embeddings(spark, sample_dir), "track_id", "embedding"
        )
    )
    metrics = reported("track embeddings")
    assert metrics["held_out_cosine"] > metrics["random_track_cosine"] + 0.1
    entries_df = read_table(spark, sample_dir, "playlist_entries").repartition(7)
    with settings(spark, SKEW_JOIN_SETTINGS):
        actual = collect_rows(
            embeddings.train_track_embeddings(entries_df), "track_id", "embedding"
        )
    assert len(actual) == len(expected)
    assert all(
        np.allclose(vector, expected[track_id], atol=1e-6)
        for track_id, vector in actual
    )


def test_adjacent_tracks_have_similar_embeddings_regardless_of_position(table_of):
    track_ids = [None] * 400
    track_ids[99:101], track_ids[399] = ["a", "b"], "far"
    vectors = embeddings.train_track_embeddings(
        table_of("playlist_entries", entries("p", track_ids))
    )
    similarities = dict(collect_rows(embeddings.find_nearest_tracks(vectors, "a")))
    assert similarities["b"] > 0.5 > similarities["far"]


def test_nearest_tracks_belong_to_same_cooccurrence_cluster(table_of):
    rng = Random(0)
    rows = []
    for n, cluster in enumerate("abc" * 40):
        rows += entries(
            f"p{n}", [None, *[f"{cluster}{i}" for i in rng.sample(range(8), 5)]]
        )
    vectors = embeddings.train_track_embeddings(table_of("playlist_entries", rows))
    assert vectors.count() == 24
    nearest = collect_rows(
        embeddings.find_nearest_tracks(vectors, "a0", k=7), "track_id"
    )
    assert sorted(nearest) == [(f"a{i}",) for i in range(1, 8)]
    assert embeddings.find_nearest_tracks(vectors, "unknown").isEmpty()
