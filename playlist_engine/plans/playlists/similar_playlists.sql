WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM playlist_tracks
)
SELECT
    a.playlist_id AS playlist_a,
    b.playlist_id AS playlist_b,
    count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.size, b.size
HAVING jaccard >= 0.5
