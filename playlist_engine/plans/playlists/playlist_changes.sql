WITH slots AS (
    SELECT playlist_id, item.id AS track_id, 1 AS is_old FROM playlist_entries
    UNION ALL
    SELECT playlist_id, id, NULL FROM fetched_entries
)
SELECT
    playlist_id,
    track_id,
    count(is_old) AS old_count,
    count(*) - old_count AS new_count,
    CASE
        WHEN old_count = 0 THEN 'added'
        WHEN new_count = 0 THEN 'removed'
        ELSE 'recounted'
    END AS change
FROM slots
WHERE track_id IS NOT NULL AND playlist_id IN (
    SELECT resource_id
    FROM latest_replies
    WHERE endpoint = 'playlists' AND json_type(doc, '$.items') = 'ARRAY')
GROUP BY playlist_id, track_id
HAVING old_count <> new_count
