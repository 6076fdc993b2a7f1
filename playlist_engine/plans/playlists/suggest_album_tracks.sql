WITH candidates AS (
    SELECT playlist_id, track_id, min(album_id) AS album_id
    FROM playlist_albums
    JOIN listings USING (album_id)
    ANTI JOIN playlist_tracks USING (playlist_id, track_id)
    GROUP BY ALL
)
SELECT
    playlist_id,
    row_number() OVER (
        PARTITION BY playlist_id ORDER BY popularity DESC NULLS LAST, track_id)::INT AS place,
    track_id,
    name AS track_name,
    album_id,
    popularity
FROM candidates JOIN current_tracks ON id = track_id
QUALIFY place <= 10
