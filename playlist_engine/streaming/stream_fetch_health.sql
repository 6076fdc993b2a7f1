SELECT
    endpoint,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS replies,
    count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (WHERE outcome = 'io_error') AS io_errors,
    count(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
    sum(strlen(coalesce(body, '')))::BIGINT AS body_bytes
FROM replies
GROUP BY ALL
