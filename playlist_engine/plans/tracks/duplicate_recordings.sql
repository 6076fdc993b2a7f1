WITH RECURSIVE titled AS (
    SELECT
        id,
        artists[1].id AS artist_id,
        duration_ms,
        trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM current_tracks
    WHERE title <> '' AND duration_ms > 0
),
matches AS (
    SELECT a.id AS track_id, b.id AS other_id
    FROM titled AS a JOIN titled AS b USING (artist_id, title)
    WHERE abs(a.duration_ms - b.duration_ms) <= 2000
),
chained(track_id, other_id) AS (
    SELECT * FROM matches
    UNION
    SELECT chained.track_id, matches.other_id
    FROM chained JOIN matches ON matches.track_id = chained.other_id
)
SELECT track_id, min(other_id) AS canonical_track_id, count(*) AS copies
FROM chained
GROUP BY track_id
HAVING count(*) > 1
