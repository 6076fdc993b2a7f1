SELECT
    listed.track_id,
    track.name AS track_name,
    listed.artist_name,
    listed.album_name,
    listed.release_date,
    track.duration_ms / 1000 AS duration_seconds,
    track.popularity,
    track.track_number,
    release_year
FROM (SELECT DISTINCT * FROM requested_album_tracks) AS listed
JOIN fetched_tracks AS track ON track.id = listed.track_id
LEFT JOIN release_years ON date_text = listed.release_date
WHERE track.resource_id IN (SELECT track_id FROM requested_album_tracks)
