WITH wanted AS (
    SELECT * FROM (
        SELECT 'playlists' AS endpoint, playlist_id AS resource_id FROM playlist_requests
        UNION SELECT 'albums', album.id FROM requested_entries
        UNION SELECT 'tracks', track_id FROM requested_album_tracks
    )
    WHERE resource_id <> ''
),
lookups AS (
    SELECT endpoint, count(resource_id) AS requested, count(response_id) AS found
    FROM (VALUES ('playlists'), ('albums'), ('tracks')) AS endpoints(endpoint)
    LEFT JOIN wanted USING (endpoint)
    LEFT JOIN latest_replies USING (endpoint, resource_id)
    GROUP BY endpoint
),
listed AS (SELECT DISTINCT * FROM requested_album_tracks)
SELECT endpoint || '_requested' AS stage, requested AS total FROM lookups
UNION ALL SELECT endpoint || '_found', found FROM lookups
UNION ALL SELECT 'entries', count(*) FROM requested_entries
UNION ALL SELECT 'album_tracks', count(*) FROM requested_album_tracks
UNION ALL SELECT 'distinct_album_tracks', count(*) FROM listed
UNION ALL
SELECT 'joined_tracks', count(*)
FROM listed JOIN fetched_tracks ON id = track_id
WHERE resource_id IN (SELECT track_id FROM listed)
