WITH declared AS (
    SELECT item.album.id AS album_id, max(item.album.total_tracks) AS declared_tracks
    FROM playlist_entries
    WHERE item.album.id <> ''
    GROUP BY ALL
),
resolved AS (
    SELECT album_id, count(*) AS resolved_tracks
    FROM (SELECT id AS album_id, unnest(track_ids) AS track_id FROM current_albums)
    WHERE track_id IN (SELECT id FROM track_docs)
    GROUP BY album_id
)
SELECT
    album_id,
    declared_tracks,
    len(track_ids) AS listed_tracks,
    listed_tracks - coalesce(resolved_tracks, 0) AS unresolved_tracks,
    CASE
        WHEN id IS NULL THEN 'no_album'
        WHEN listed_tracks = 0 THEN 'no_tracks'
        WHEN listed_tracks < declared_tracks THEN 'cut_short'
        WHEN unresolved_tracks > 0 THEN 'tracks_missing'
        ELSE 'complete'
    END AS verdict
FROM declared LEFT JOIN resolved USING (album_id) LEFT JOIN current_albums ON id = album_id
