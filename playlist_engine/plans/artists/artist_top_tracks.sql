SELECT
    artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, id)::INT AS place,
    id AS track_id,
    name AS track_name,
    album.id AS album_id,
    popularity
FROM (SELECT *, unnest(artist_ids) AS artist_id FROM current_tracks WHERE popularity IS NOT NULL)
QUALIFY place <= 10
