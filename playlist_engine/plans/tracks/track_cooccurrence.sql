WITH pairs AS (
    SELECT a.track_id, b.track_id AS other_track_id, count(*) AS shared_playlists
    FROM playlist_tracks AS a JOIN playlist_tracks AS b USING (playlist_id)
    WHERE a.track_id <> b.track_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    track_id,
    row_number() OVER (
        PARTITION BY track_id ORDER BY shared_playlists DESC, other_track_id)::INT AS place,
    other_track_id,
    shared_playlists,
    shared_playlists / playlists AS confidence
FROM pairs
JOIN (SELECT track_id, count(*) AS playlists FROM playlist_tracks GROUP BY ALL) USING (track_id)
QUALIFY place <= 10
