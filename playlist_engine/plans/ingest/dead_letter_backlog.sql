WITH history AS (
    SELECT
        *,
        bool_or(outcome = 'kept') OVER (PARTITION BY endpoint, resource_id) AS ever_usable,
        bool_or(outcome = 'kept') OVER (
            PARTITION BY endpoint, resource_id ORDER BY fetched_at DESC, response_id DESC
        ) AS recovered
    FROM replies
    WHERE resource_id <> ''
)
SELECT
    endpoint,
    resource_id,
    count(*) AS failures,
    min(fetched_at) AS first_failed_at,
    max(fetched_at) AS last_failed_at,
    last(status ORDER BY fetched_at, response_id) AS last_status,
    ever_usable
FROM history
WHERE NOT recovered
GROUP BY ALL
