WITH RECURSIVE credits AS (
    SELECT DISTINCT * FROM (
        SELECT album.id AS album_id, unnest(artist_ids) AS artist_id
        FROM current_tracks
        WHERE album.id <> ''
    )
),
most_playlisted AS (
    SELECT item.album.id AS album_id
    FROM playlist_entries
    WHERE item.album.id <> ''
    GROUP BY ALL
    ORDER BY count(*) DESC, album_id
    LIMIT 1
),
levels(hops, frontier, seen) AS (
    SELECT 0, [album_id], [album_id] FROM most_playlisted
    UNION ALL
    SELECT hops + 1, list(DISTINCT near.album_id), seen || list(DISTINCT near.album_id)
    FROM (SELECT hops, seen, unnest(frontier) AS album_id FROM levels)
    JOIN credits AS own USING (album_id)
    JOIN credits AS near USING (artist_id)
    WHERE NOT list_contains(seen, near.album_id)
    GROUP BY hops, seen
)
SELECT album_id, min(hops) AS hops
FROM (
    SELECT unnest(frontier) AS album_id, hops FROM levels
    UNION ALL
    SELECT album.id, NULL FROM current_tracks WHERE album.id <> ''
)
GROUP BY album_id
