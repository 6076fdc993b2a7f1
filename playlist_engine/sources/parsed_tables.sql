-- The input tables as the jobs read them. Every job's SQL may use these names.
WITH replies AS (
    SELECT *, CASE WHEN outcome = 'kept' THEN parsed END AS doc
    FROM (
        SELECT
            *,
            CASE WHEN json_valid(body) THEN body::JSON END AS parsed,
            CASE
                WHEN status IS NULL THEN 'io_error'
                WHEN status = 429 THEN 'rate_limited'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN len(json_keys(parsed)) > 0 THEN 'kept'
                ELSE 'empty'
            END AS outcome,
            CASE WHEN regexp_full_match(retry_after, '[0-9]{1,9}')
                THEN retry_after::BIGINT ELSE 3 END AS asked_wait
        FROM (SELECT DISTINCT * FROM api_responses)
    )
),
latest_replies AS (
    SELECT endpoint, resource_id, response_id, fetched_at, doc
    FROM replies
    WHERE outcome = 'kept' AND resource_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, resource_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
track_json AS (
    SELECT 'reply' AS origin, response_id AS origin_id, 0 AS pos, doc AS track
    FROM replies
    WHERE endpoint = 'tracks' AND outcome = 'kept'
    UNION ALL
    SELECT 'playlist', response_id, n - 1, slot -> '$.item'
    FROM replies, unnest(json_extract(doc, '$.items[*]')) WITH ORDINALITY AS slots(slot, n)
    WHERE endpoint = 'playlists' AND json_type(slot, '$.item') = 'OBJECT'
    UNION ALL
    SELECT 'batch', batch_id, n - 1, element
    FROM
        track_batches,
        unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]'))
            WITH ORDINALITY AS elements(element, n)
),
typed_tracks AS (
    SELECT
        origin,
        origin_id,
        pos::INT AS pos,
        track ->> '$.id' AS id,
        track ->> '$.name' AS name,
        numbers[1] AS duration_ms,
        numbers[2] AS popularity,
        numbers[3] AS track_number,
        CASE WHEN json_type(track, '$.artists') = 'ARRAY' THEN [
            CASE WHEN json_type(artist) = 'OBJECT'
                THEN {'id': artist ->> '$.id', 'name': artist ->> '$.name'} END
            FOR artist IN json_extract(track, '$.artists[*]')
        ] END AS artists,
        CASE WHEN json_type(track, '$.album') = 'OBJECT' THEN {
            'id': track ->> '$.album.id',
            'name': track ->> '$.album.name',
            'album_type': track ->> '$.album.album_type',
            'release_date': track ->> '$.album.release_date',
            'total_tracks': numbers[4]
        } END AS album
    FROM (
        SELECT *, [
            CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(n AS BIGINT) END
            FOR n IN json_extract(
                track, ['$.duration_ms', '$.popularity', '$.track_number', '$.album.total_tracks'])
        ] AS numbers
        FROM track_json
    )
),
typed_albums AS (
    SELECT
        response_id,
        doc ->> '$.id' AS album_id,
        doc ->> '$.name' AS album_name,
        doc ->> '$.release_date' AS release_date,
        doc ->> '$.type' AS type,
        doc ->> '$.artists[0].name' AS artist_name,
        [slot ->> '$.id' FOR slot IN json_extract(doc, '$.tracks.items[*]')] AS track_ids,
        CASE WHEN json_type(doc, '$.popularity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.popularity' AS BIGINT) END AS popularity
    FROM replies
    WHERE endpoint = 'albums' AND outcome = 'kept'
),
fetched_tracks AS (
    SELECT resource_id, response_id, fetched_at, typed_tracks.* EXCLUDE (origin, origin_id, pos)
    FROM latest_replies JOIN typed_tracks ON origin = 'reply' AND origin_id = response_id
),
fetched_albums AS (
    SELECT resource_id, typed_albums.* FROM latest_replies JOIN typed_albums USING (response_id)
),
fetched_entries AS (
    SELECT
        resource_id AS playlist_id,
        pos AS entry_pos,
        typed_tracks.* EXCLUDE (origin, origin_id, pos)
    FROM latest_replies JOIN typed_tracks ON origin = 'playlist' AND origin_id = response_id
),
requested_entries AS (
    SELECT * FROM fetched_entries WHERE playlist_id IN (SELECT playlist_id FROM playlist_requests)
),
requested_album_tracks AS (
    SELECT
        album_id, album_name, release_date, type, artist_name,
        unnest(track_ids) AS track_id, popularity
    FROM fetched_albums
    WHERE resource_id IN (SELECT album.id FROM requested_entries)
),
current_tracks AS (
    SELECT *, list_distinct([artist.id FOR artist IN artists]) AS artist_ids
    FROM track_docs
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_id DESC) = 1
),
current_albums AS (
    SELECT *, coalesce([slot.id FOR slot IN tracks.items], []) AS track_ids
    FROM album_docs
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_id DESC) = 1
),
listings AS (
    SELECT DISTINCT id AS album_id, unnest(track_ids) AS track_id FROM current_albums
),
playlist_albums AS (
    SELECT DISTINCT playlist_id, item.album.id AS album_id FROM playlist_entries
),
playlist_tracks AS (
    SELECT DISTINCT playlist_id, item.id AS track_id FROM playlist_entries WHERE item.id IS NOT NULL
),
release_years AS (
    SELECT date_text, TRY_CAST(date_text[:4] AS INT) AS release_year
    FROM (
        SELECT release_date AS date_text FROM album_docs
        UNION SELECT release_date FROM typed_albums
        UNION SELECT album.release_date FROM track_docs
        UNION SELECT item.album.release_date FROM playlist_entries
    )
    WHERE regexp_full_match(date_text, '[0-9]{4}(-[0-9]{2}){0,2}')
        AND date_text[:4] <> '0000'
        AND try_strptime((date_text || '-01-01')[:10], '%Y-%m-%d') IS NOT NULL
)
