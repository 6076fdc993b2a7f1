WITH picks AS (
    SELECT DISTINCT playlist_id, item.album.id AS album_id, item.id AS track_id, true AS is_held
    FROM playlist_entries
)
SELECT
    playlist_id,
    album_id,
    count(*) AS album_tracks,
    count(is_held) AS held_tracks,
    held_tracks / album_tracks AS coverage
FROM playlist_albums
JOIN listings USING (album_id)
LEFT JOIN picks USING (playlist_id, album_id, track_id)
WHERE track_id IS NOT NULL
GROUP BY playlist_id, album_id
