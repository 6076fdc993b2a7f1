WITH refused AS (
    SELECT
        *,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
            PARTITION BY endpoint ORDER BY fetched_at) AS gap_micros
    FROM replies
    WHERE status = 429
),
numbered AS (
    SELECT
        *,
        count(CASE WHEN gap_micros > 300000000 THEN 1 END) OVER (
            PARTITION BY endpoint ORDER BY fetched_at) AS episode
    FROM refused
)
SELECT
    endpoint,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS refusals,
    sum(asked_wait)::BIGINT AS asked_wait_seconds
FROM numbered
GROUP BY endpoint, episode
