SELECT resource_id AS requested_id, id, name, duration_ms, popularity, track_number, artists, album
FROM fetched_tracks
WHERE resource_id IN (SELECT track_id FROM listings)
