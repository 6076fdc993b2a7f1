SELECT
    playlist_id,
    item.album.album_type AS album_type,
    item.album.id AS album_id,
    item.album.name AS album_name,
    item.album.release_date AS release_date,
    item.album.total_tracks AS total_tracks,
    item.artists[1].name AS main_artist_name,
    item.duration_ms AS duration_ms,
    item.id AS track_id,
    item.name AS track_name,
    item.popularity AS popularity
FROM playlist_entries
WHERE item IS NOT NULL
