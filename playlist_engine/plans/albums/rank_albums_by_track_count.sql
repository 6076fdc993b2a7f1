SELECT album_id, name AS album_name, count(*) AS count
FROM listings JOIN current_albums ON id = album_id
WHERE album_id IN (SELECT album_id FROM playlist_albums)
GROUP BY ALL
ORDER BY count DESC, album_id
