WITH wanted AS (
    SELECT 'playlists' AS endpoint, playlist_id AS resource_id FROM playlist_requests
    UNION SELECT 'albums', album.id FROM requested_entries
    UNION SELECT 'tracks', track_id FROM requested_album_tracks
),
best AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, resource_id
        ORDER BY outcome = 'kept' DESC, fetched_at DESC, response_id DESC) = 1
)
SELECT
    endpoint,
    resource_id,
    CASE
        WHEN outcome IS DISTINCT FROM 'kept' THEN coalesce(outcome, 'unanswered')
        WHEN json_type(doc, '$.items') IS NULL THEN 'missing'
        WHEN json_type(doc, '$.items') = 'NULL' THEN 'null'
        WHEN json_type(doc, '$.items') <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(doc, '$.items') = 0 THEN 'empty'
        ELSE 'no_records'
    END AS reason,
    response_id,
    status
FROM wanted LEFT JOIN best USING (endpoint, resource_id)
WHERE resource_id <> '' AND (
    outcome IS DISTINCT FROM 'kept'
    OR endpoint = 'playlists' AND resource_id NOT IN (SELECT playlist_id FROM requested_entries))
