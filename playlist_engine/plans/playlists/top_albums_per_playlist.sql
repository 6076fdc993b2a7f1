SELECT
    playlist_id,
    row_number() OVER (PARTITION BY playlist_id ORDER BY track_count DESC, album_id)::INT AS place,
    album_id,
    name AS album_name,
    track_count
FROM playlist_albums
JOIN (SELECT album_id, count(track_id) AS track_count FROM listings GROUP BY ALL) USING (album_id)
JOIN current_albums ON id = album_id
QUALIFY place <= 5
