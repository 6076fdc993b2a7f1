WITH added AS (
    SELECT added_by AS curator_id, playlist_id, item.popularity, item.artists[1].id AS artist_id
    FROM playlist_entries
    WHERE item IS NOT NULL AND added_by IS NOT NULL
),
favourites AS (
    SELECT curator_id, artist_id AS top_artist_id, count(*) AS top_entries
    FROM added
    WHERE artist_id IS NOT NULL
    GROUP BY curator_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY curator_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT
    curator_id,
    count(*) AS entries,
    count(DISTINCT playlist_id) AS playlists,
    avg(popularity) AS avg_popularity,
    top_artist_id,
    max(top_entries) / count(*) AS top_artist_share
FROM added LEFT JOIN favourites USING (curator_id)
GROUP BY curator_id, top_artist_id
