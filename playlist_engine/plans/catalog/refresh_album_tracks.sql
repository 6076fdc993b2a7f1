WITH news AS (
    SELECT resource_id AS album_id, fetched_at, album_name, track_ids
    FROM replies LEFT JOIN typed_albums USING (response_id)
    WHERE endpoint = 'albums' AND resource_id <> '' AND (outcome = 'kept' OR status = 404)
    QUALIFY row_number() OVER (
        PARTITION BY resource_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
applied AS (
    SELECT * FROM news
    ANTI JOIN current_albums AS stored
        ON stored.id = news.album_id AND stored.fetched_at >= news.fetched_at
),
earlier AS (
    SELECT album_id, track_id, name AS album_name, true AS was_there
    FROM listings JOIN current_albums ON id = album_id
),
later AS (
    SELECT album_id, unnest(track_ids) AS track_id, album_name, true AS is_there FROM applied
    UNION
    SELECT * FROM earlier ANTI JOIN applied USING (album_id)
)
SELECT
    album_id,
    track_id,
    CASE WHEN is_there THEN later.album_name ELSE earlier.album_name END AS album_name,
    CASE
        WHEN was_there AND is_there THEN 'kept'
        WHEN is_there THEN 'added'
        ELSE 'removed'
    END AS change
FROM earlier FULL JOIN later USING (album_id, track_id)
WHERE track_id IS NOT NULL
