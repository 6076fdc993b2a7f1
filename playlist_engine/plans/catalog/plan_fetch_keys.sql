WITH mentioned AS (
    SELECT 'albums' AS endpoint, item.album.id AS resource_id FROM playlist_entries
    UNION ALL
    SELECT 'tracks', unnest(track_ids)
    FROM current_albums
    WHERE id <> '' AND id IN (SELECT album_id FROM playlist_albums)
),
fetched AS (
    SELECT 'albums' AS endpoint, id AS resource_id, max(fetched_at) AS last_fetched_at
    FROM album_docs GROUP BY id
    UNION ALL
    SELECT 'tracks', id, max(fetched_at) FROM track_docs GROUP BY id
)
SELECT
    endpoint,
    resource_id,
    count(*) AS mentions,
    last_fetched_at,
    CASE
        WHEN last_fetched_at IS NULL THEN 'missing'
        WHEN last_fetched_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM mentioned LEFT JOIN fetched USING (endpoint, resource_id)
WHERE resource_id <> ''
GROUP BY endpoint, resource_id, last_fetched_at
