SELECT playlist_id, artist.id AS artist_id, artist.name AS artist_name
FROM (SELECT playlist_id, unnest(artists) AS artist FROM requested_entries)
