WITH recorded AS (
    SELECT *, row_number() OVER in_order AS attempt,
        count(*) FILTER (status IS DISTINCT FROM 429) OVER (
            in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answers_before
    FROM replies
    WHERE resource_id <> ''
    WINDOW in_order AS (PARTITION BY endpoint, resource_id ORDER BY fetched_at, response_id)
),
played AS (SELECT * FROM recorded WHERE attempt <= 3 AND answers_before = 0),
playlist_keys AS (
    SELECT DISTINCT 'playlists' AS endpoint, playlist_id AS resource_id FROM playlist_requests
),
album_keys AS (
    SELECT DISTINCT 'albums' AS endpoint, album.id AS resource_id
    FROM playlist_keys
    JOIN played USING (endpoint, resource_id)
    JOIN typed_tracks ON origin = 'playlist' AND origin_id = response_id
),
track_keys AS (
    SELECT DISTINCT 'tracks' AS endpoint, unnest(track_ids) AS resource_id
    FROM album_keys JOIN played USING (endpoint, resource_id) JOIN typed_albums USING (response_id)
),
possible_calls AS (
    SELECT *, unnest([1, 2, 3]) AS attempt
    FROM (FROM playlist_keys UNION ALL FROM album_keys UNION ALL FROM track_keys)
    WHERE resource_id <> ''
)
SELECT
    endpoint,
    resource_id,
    attempt::INT AS attempt,
    endpoint || '/' || url_encode(resource_id) || IF(endpoint = 'playlists', '/items', '')
        || '?market=XA&client=catalog+crawl%2F1' AS target,
    response_id,
    status,
    IF(status = 429 AND attempt < 3, asked_wait, 0)::BIGINT AS wait_seconds
FROM possible_calls LEFT JOIN played USING (endpoint, resource_id, attempt)
QUALIFY lag(status, 1, 429) OVER (PARTITION BY endpoint, resource_id ORDER BY attempt) = 429
