WITH firsts AS (
    SELECT entry_id, playlist_id, entry_pos, item.id AS track_id, count(*) OVER repeats AS copies
    FROM playlist_entries
    WHERE item IS NOT NULL
    WINDOW repeats AS (
        PARTITION BY playlist_id, item.id, CASE WHEN item.id IS NULL THEN entry_id END)
    QUALIFY row_number() OVER (repeats ORDER BY entry_pos, entry_id) = 1
)
SELECT
    entry_id,
    playlist_id,
    track_id,
    (row_number() OVER (PARTITION BY playlist_id ORDER BY entry_pos, entry_id) - 1)::INT AS new_pos,
    copies
FROM firsts
