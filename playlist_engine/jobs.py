"""Job registry. Each job takes `(spark, data_dir)` plus optional kwargs and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playlist_engine.learning import (
    album_type,
    embeddings,
    popularity_model,
    recommendations,
    segments,
)
from playlist_engine.plans.albums import chart, neighbourhood, rankings, summary
from playlist_engine.plans.artists import directory, network, reach
from playlist_engine.plans.catalog import (
    build,
    calls,
    flatten,
    maintenance,
    stored,
    whole,
)
from playlist_engine.plans.ingest import compaction, inference, payloads, responses
from playlist_engine.plans.playlists import editing, expansion, profiles, similarity
from playlist_engine.plans.quality import audits, validation
from playlist_engine.plans.tracks import companions, popularity, recordings, trends
from playlist_engine.streaming import documents, monitoring, outcomes, trending

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        build.build_track_catalog,
        build.track_details,
        build.catalog_stage_counts,
        build.catalog_failed_lookups,
        build.ingest_playlist_tracks,
        build.list_playlist_artists,
        build.lookup_albums,
        build.lookup_tracks,
        flatten.playlist_metadata,
        maintenance.upsert_track_docs,
        maintenance.refresh_album_tracks,
        stored.expand_to_album_tracks,
        stored.store_track_catalog,
        stored.plan_fetch_keys,
        calls.crawl_catalog,
        whole.store_whole_documents,
        compaction.compact_response_store,
        inference.infer_document_schema,
        inference.parse_documents,
        payloads.check_playlist_payloads,
        payloads.json_array_to_rows,
        responses.fetch_by_key,
        responses.split_responses,
        responses.dead_letter_backlog,
        chart.weekly_album_chart,
        neighbourhood.expand_catalog_by_hops,
        rankings.top_albums_by_track_count,
        rankings.rank_albums_by_track_count,
        rankings.rank_albums_by_own_popularity,
        rankings.rank_albums_by_playlist_entries,
        rankings.avg_popularity_by_album,
        summary.album_summary,
        editing.dedupe_playlist_entries,
        editing.playlist_changes,
        expansion.top_albums_per_playlist,
        expansion.playlist_album_coverage,
        expansion.track_features_by_playlist,
        expansion.suggest_album_tracks,
        profiles.playlist_profile,
        profiles.curator_taste,
        similarity.similar_playlists,
        directory.build_artist_table,
        directory.artist_top_tracks,
        network.artist_collaborations,
        network.artist_components,
        network.artist_influence,
        network.artist_communities,
        reach.artist_reach,
        reach.approx_artist_reach,
        companions.track_cooccurrence,
        popularity.track_popularity_percentiles,
        popularity.track_popularity_history,
        popularity.popularity_when_added,
        recordings.duplicate_recordings,
        recordings.match_track_versions,
        trends.release_year_trends,
        trends.approx_duration_quantiles,
        trends.frequent_tracks,
        audits.audit_album_completeness,
        audits.audit_embedded_tracks,
        validation.validate_track_docs,
        documents.stream_playlist_metadata,
        documents.stream_latest_tracks,
        documents.stream_track_details,
        monitoring.stream_fetch_health,
        monitoring.stream_rate_limit_episodes,
        outcomes.stream_request_outcomes,
        trending.stream_trending_albums,
        album_type.classify_album_type,
        embeddings.track_embeddings,
        popularity_model.predict_track_popularity,
        recommendations.recommend_playlist_tracks,
        segments.cluster_playlists,
    )
}
