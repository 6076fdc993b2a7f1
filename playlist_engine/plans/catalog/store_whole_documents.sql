WITH found AS (
    SELECT endpoint, resource_id, (n - 1)::INT AS entry_pos, slot -> '$.item' AS doc
    FROM latest_replies, unnest(json_extract(doc, '$.items[*]')) WITH ORDINALITY AS slots(slot, n)
    WHERE endpoint = 'playlists'
        AND resource_id IN (SELECT playlist_id FROM playlist_requests)
        AND json_type(slot, '$.item') = 'OBJECT'
    UNION ALL
    SELECT endpoint, resource_id, NULL, doc
    FROM latest_replies
    WHERE endpoint = 'albums' AND resource_id IN (SELECT album.id FROM requested_entries)
        OR endpoint = 'tracks' AND resource_id IN (SELECT track_id FROM requested_album_tracks)
)
SELECT
    endpoint,
    resource_id,
    entry_pos,
    list_sort([
        name FOR name IN json_keys(doc) IF json_type(doc, '$."' || name || '"') <> 'NULL'
    ]) AS filled_fields,
    doc ->> '$.id' AS id,
    doc ->> '$.label' AS label,
    TRY_CAST(doc -> '$.explicit' AS BOOLEAN) AS explicit,
    TRY_CAST(doc -> '$.disc_number' AS BIGINT) AS disc_number,
    TRY_CAST(doc -> '$.gain_db' AS DOUBLE) AS gain_db,
    TRY_CAST(doc -> '$.available_markets' AS VARCHAR[]) AS available_markets,
    doc ->> '$.linked_from.id' AS linked_from_id
FROM found
