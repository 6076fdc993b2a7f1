WITH RECURSIVE links AS (
    SELECT DISTINCT artist_id, other_id
    FROM current_tracks, unnest(artist_ids) AS a(artist_id), unnest(artist_ids) AS b(other_id)
),
reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM links
    UNION
    SELECT reachable.artist_id, links.other_id
    FROM reachable JOIN links ON links.artist_id = reachable.other_id
)
SELECT artist_id, min(other_id) AS component_id, count(*) AS component_size
FROM reachable
GROUP BY artist_id
