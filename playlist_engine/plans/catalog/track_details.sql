SELECT
    listed.album_name,
    listed.release_date,
    listed.artist_name,
    listed.track_id,
    track.name AS track_name,
    track.duration_ms / 1000 AS duration_seconds,
    track.popularity,
    track.track_number
FROM (SELECT DISTINCT * FROM requested_album_tracks) AS listed
JOIN fetched_tracks AS track ON track.id = listed.track_id
WHERE track.resource_id IN (SELECT track_id FROM requested_album_tracks)
