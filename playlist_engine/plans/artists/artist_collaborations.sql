SELECT
    artist_a,
    artist_b,
    count(*) AS shared_tracks,
    count(DISTINCT album.id) AS shared_albums,
    avg(popularity) AS avg_popularity
FROM current_tracks, unnest(artist_ids) AS a(artist_a), unnest(artist_ids) AS b(artist_b)
WHERE artist_a < artist_b
GROUP BY ALL
