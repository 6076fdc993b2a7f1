WITH versions AS (
    SELECT id, name, album, duration_ms, popularity, track_number, fetched_at, NULL AS response_id
    FROM current_tracks
    UNION ALL
    SELECT id, name, album, duration_ms, popularity, track_number, fetched_at, response_id
    FROM typed_tracks JOIN replies ON origin = 'reply' AND origin_id = response_id
    WHERE id IS NOT NULL
)
SELECT
    id AS track_id,
    name AS track_name,
    album.id AS album_id,
    duration_ms,
    popularity,
    track_number,
    fetched_at,
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM current_tracks) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC NULLS FIRST) = 1
