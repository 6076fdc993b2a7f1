SELECT album_id, album_name, count(track_id) AS track_count
FROM (SELECT DISTINCT * FROM requested_album_tracks)
GROUP BY ALL
ORDER BY track_count DESC, album_id NULLS FIRST, album_name NULLS FIRST
LIMIT 5
