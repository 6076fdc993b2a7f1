WITH payloads AS (
    SELECT
        *,
        json_type(doc, '$.items') AS kind,
        CASE WHEN kind = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS slots,
        len(slots) AS item_count,
        len([slot FOR slot IN slots IF json_type(slot, '$.item') = 'OBJECT']) AS record_count
    FROM replies
    WHERE endpoint = 'playlists' AND status BETWEEN 200 AND 299
)
SELECT
    response_id,
    resource_id AS playlist_id,
    CASE
        WHEN outcome = 'malformed' THEN 'malformed'
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'NULL' THEN 'null'
        WHEN kind <> 'ARRAY' THEN 'not_array'
        WHEN item_count = 0 THEN 'empty'
        WHEN record_count = 0 THEN 'no_records'
        ELSE 'ok'
    END AS verdict,
    item_count,
    record_count
FROM payloads
