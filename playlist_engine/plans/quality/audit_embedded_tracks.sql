WITH comparisons AS (
    SELECT
        track.id AS track_id,
        item.name IS DISTINCT FROM track.name AS track_name,
        item.duration_ms IS DISTINCT FROM track.duration_ms AS duration_ms,
        item.album.id IS DISTINCT FROM track.album.id AS album_id,
        item.album.name IS DISTINCT FROM track.album.name AS album_name,
        item.album.release_date IS DISTINCT FROM track.album.release_date AS release_date,
        item.artists[1].name IS DISTINCT FROM track.artists[1].name AS main_artist_name
    FROM playlist_entries JOIN current_tracks AS track ON track.id = item.id
)
SELECT track_id, field_name, count(*) AS compared, count(*) FILTER (WHERE differs) AS differing
FROM (UNPIVOT comparisons ON COLUMNS(* EXCLUDE track_id) INTO NAME field_name VALUE differs)
GROUP BY ALL
HAVING differing > 0
