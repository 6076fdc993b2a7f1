SELECT
    artist.id AS artist_id,
    first(artist.name ORDER BY fetched_at DESC, doc_id DESC, credit_pos)
        FILTER (WHERE artist.name IS NOT NULL) AS artist_name,
    count(DISTINCT artist.name) AS name_count,
    count(DISTINCT id) AS tracks,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM (
    SELECT *, unnest(artists) AS artist, generate_subscripts(artists, 1) AS credit_pos
    FROM track_docs
)
WHERE artist.id IS NOT NULL
GROUP BY ALL
