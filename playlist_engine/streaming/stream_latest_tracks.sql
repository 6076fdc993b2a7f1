SELECT
    resource_id AS track_id, response_id, fetched_at, name AS track_name,
    album.id AS album_id, duration_ms, popularity, track_number
FROM fetched_tracks
