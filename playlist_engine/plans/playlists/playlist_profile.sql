WITH credited AS (
    SELECT playlist_id, count(DISTINCT nullif(artist.id, '')) AS artists
    FROM (SELECT playlist_id, unnest(item.artists) AS artist FROM playlist_entries)
    GROUP BY playlist_id
)
SELECT
    playlist_id,
    count(item) AS entries,
    count(*) - count(item) AS dead_entries,
    count(DISTINCT nullif(item.id, '')) AS tracks,
    count(DISTINCT nullif(item.album.id, '')) AS albums,
    coalesce(max(credited.artists), 0) AS artists,
    sum(item.duration_ms) / 1000 AS total_seconds,
    avg(item.popularity) AS avg_popularity,
    min(release_year) AS first_year,
    max(release_year) AS last_year
FROM playlist_entries
LEFT JOIN credited USING (playlist_id)
LEFT JOIN release_years ON date_text = item.album.release_date
GROUP BY playlist_id
