SELECT
    request_id,
    playlist_id,
    requested_at,
    response_id,
    (epoch_us(fetched_at) - epoch_us(requested_at)) / 1000000 AS delay_seconds
FROM playlist_requests
LEFT JOIN api_responses
    ON endpoint = 'playlists'
    AND status BETWEEN 200 AND 299
    AND resource_id = playlist_id
    AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 15 MINUTES
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
