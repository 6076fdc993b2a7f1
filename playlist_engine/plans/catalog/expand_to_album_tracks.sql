SELECT
    album_id, name AS album_name, release_date, type,
    artists[1].name AS artist_name, track_id, popularity
FROM listings JOIN current_albums ON id = album_id
WHERE album_id IN (SELECT album_id FROM playlist_albums)
