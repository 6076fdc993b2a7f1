SELECT
    album_id,
    track_id,
    track.name AS track_name,
    release.artists[1].name AS artist_name,
    release.name AS album_name,
    release.release_date,
    track.duration_ms / 1000 AS duration_seconds,
    track.popularity,
    track.track_number,
    release_year
FROM listings
JOIN current_albums AS release ON release.id = album_id
JOIN current_tracks AS track ON track.id = track_id
LEFT JOIN release_years ON date_text = release.release_date
