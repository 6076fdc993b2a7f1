SELECT
    response_id,
    endpoint,
    resource_id,
    fetched_at,
    status,
    retry_after,
    body,
    CASE
        WHEN response_id IN (SELECT response_id FROM latest_replies) THEN 'current'
        WHEN resource_id <> '' AND row_number() OVER (
            PARTITION BY endpoint, resource_id ORDER BY fetched_at DESC, response_id DESC) = 1
            THEN 'last_failure'
        WHEN fetched_at >= TIMESTAMPTZ '2026-01-09 00:00:00+00' THEN 'recent'
    END AS kept_as
FROM replies
QUALIFY kept_as IS NOT NULL
