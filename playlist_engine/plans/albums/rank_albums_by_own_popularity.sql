SELECT id AS album_id, name AS album_name, popularity::DOUBLE AS avg_popularity
FROM current_albums
WHERE len(track_ids) > 0 AND id IN (SELECT album_id FROM playlist_albums)
ORDER BY avg_popularity DESC NULLS LAST, album_id
