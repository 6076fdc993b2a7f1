SELECT
    listed.resource_id AS album_id,
    album_name,
    release_date,
    artist_name,
    track_id,
    track.name AS track_name,
    track.duration_ms / 1000 AS duration_seconds,
    track.popularity,
    track.track_number
FROM (SELECT *, unnest(list_distinct(track_ids)) AS track_id FROM fetched_albums) AS listed
JOIN fetched_tracks AS track ON track.resource_id = track_id AND track.id = track_id
