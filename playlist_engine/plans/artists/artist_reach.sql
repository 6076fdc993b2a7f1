SELECT
    artist_id,
    count(*) AS entries,
    count(*) FILTER (WHERE artist_id = item.artists[1].id) AS lead_entries,
    count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT item.id) AS tracks,
    count(DISTINCT added_by) AS curators,
    rank() OVER (ORDER BY count(DISTINCT playlist_id) DESC) AS reach_rank
FROM (
    SELECT *, unnest(list_distinct([artist.id FOR artist IN item.artists])) AS artist_id
    FROM playlist_entries
)
GROUP BY artist_id
