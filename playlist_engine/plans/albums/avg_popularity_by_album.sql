SELECT
    item.album.id AS album_id,
    item.album.name AS album_name,
    avg(item.popularity) AS avg_popularity
FROM playlist_entries
WHERE item IS NOT NULL
GROUP BY ALL
ORDER BY avg_popularity DESC NULLS LAST, album_id NULLS FIRST, album_name NULLS FIRST
