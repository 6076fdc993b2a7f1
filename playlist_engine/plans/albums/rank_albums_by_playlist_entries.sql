SELECT item.album.id AS album_id, item.album.name AS album_name, count(*) AS count
FROM playlist_entries
WHERE item IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, album_id NULLS FIRST, album_name NULLS FIRST
