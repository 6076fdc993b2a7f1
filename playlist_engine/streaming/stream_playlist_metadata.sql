SELECT
    response_id,
    pos AS entry_pos,
    resource_id AS playlist_id,
    album.album_type AS album_type,
    album.id AS album_id,
    album.name AS album_name,
    album.release_date AS release_date,
    album.total_tracks AS total_tracks,
    artists[1].name AS main_artist_name,
    duration_ms,
    id AS track_id,
    name AS track_name,
    popularity
FROM typed_tracks JOIN replies ON origin = 'playlist' AND origin_id = response_id
