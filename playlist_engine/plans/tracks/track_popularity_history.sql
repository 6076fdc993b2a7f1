WITH readings AS (
    SELECT id AS track_id, fetched_at, arg_max(popularity, doc_id) AS popularity
    FROM track_docs
    WHERE id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT track_id, popularity, min(fetched_at) AS valid_from, count(*) AS readings
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY track_id ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY track_id, popularity ORDER BY fetched_at) AS run
        FROM readings
    )
    GROUP BY track_id, popularity, run
)
SELECT
    track_id,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    popularity,
    readings,
    popularity - lag(popularity) OVER in_time AS popularity_change
FROM runs
WINDOW in_time AS (PARTITION BY track_id ORDER BY valid_from)
