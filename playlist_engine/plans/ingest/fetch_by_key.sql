WITH keys AS (
    SELECT endpoint, resource_id FROM api_responses
    UNION SELECT 'playlists', playlist_id FROM playlist_requests
),
recorded AS (
    SELECT *, row_number() OVER (
        PARTITION BY endpoint, resource_id ORDER BY fetched_at, response_id) AS attempt
    FROM replies
),
calls AS (
    SELECT *, sum(asked_wait) OVER (
        PARTITION BY endpoint, resource_id ORDER BY attempt
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS waited
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM keys WHERE resource_id <> '')
    LEFT JOIN recorded USING (endpoint, resource_id, attempt)
)
SELECT
    endpoint,
    resource_id,
    status,
    attempt::INT AS attempts,
    coalesce(waited, 0)::BIGINT AS waited_seconds,
    body,
    CASE WHEN status BETWEEN 200 AND 299 THEN NULL ELSE coalesce(outcome, 'io_error') END AS error
FROM calls
WHERE status IS DISTINCT FROM 429 OR attempt = 3
QUALIFY row_number() OVER (PARTITION BY endpoint, resource_id ORDER BY attempt) = 1
