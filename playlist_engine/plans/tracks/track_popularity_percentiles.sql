SELECT
    id AS track_id,
    release_year,
    popularity,
    cume_dist() OVER (ORDER BY popularity) AS overall_share,
    cume_dist() OVER (PARTITION BY release_year ORDER BY popularity) AS year_share
FROM current_tracks LEFT JOIN release_years ON date_text = album.release_date
WHERE popularity IS NOT NULL
