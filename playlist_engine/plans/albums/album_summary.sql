SELECT
    release.id AS album_id,
    release.name AS album_name,
    release.popularity AS album_popularity,
    count(track.id) AS found_tracks,
    sum(track.duration_ms) / 1000 AS total_seconds,
    median(track.duration_ms) / 1000 AS median_seconds,
    avg(track.popularity) AS avg_track_popularity,
    first(track.id ORDER BY track.popularity DESC, track.id)
        FILTER (WHERE track.popularity IS NOT NULL) AS top_track_id
FROM current_albums AS release
LEFT JOIN listings ON listings.album_id = release.id
LEFT JOIN current_tracks AS track ON track.id = track_id
GROUP BY ALL
