WITH additions AS (
    SELECT
        item.album.id AS album_id,
        epoch_us(added_at) // 86400000000 AS day,
        unnest(range(7)) AS age
    FROM playlist_entries
    WHERE item.album.id <> '' AND epoch_us(added_at) > 0
)
SELECT
    to_timestamp((day - age) * 86400) AS window_start,
    album_id,
    count(*) AS adds,
    count(*) FILTER (WHERE age = 6) AS last_day_adds
FROM additions
GROUP BY ALL
HAVING count(*) >= 5
