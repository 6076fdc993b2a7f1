SELECT
    ['year_type', 'year', 'type', 'all'][grouping(release_year, album_type) + 1] AS grain,
    release_year,
    album_type,
    count(*) AS tracks,
    count(DISTINCT album.id) AS albums,
    avg(duration_ms) / 1000 AS avg_duration_seconds,
    avg(popularity) AS avg_popularity
FROM (SELECT *, lower(album.album_type) AS album_type FROM current_tracks)
LEFT JOIN release_years ON date_text = album.release_date
GROUP BY CUBE (release_year, album_type)
HAVING count(*) > 0
