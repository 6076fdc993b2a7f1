SELECT
    entry_id,
    item.id AS track_id,
    reading.fetched_at AS observed_at,
    reading.popularity AS popularity_then,
    item.popularity - reading.popularity AS popularity_change
FROM playlist_entries
LEFT JOIN track_docs AS reading
    ON reading.id = item.id AND reading.popularity IS NOT NULL AND reading.fetched_at <= added_at
WHERE item.id IS NOT NULL AND added_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY fetched_at DESC, doc_id DESC) = 1
