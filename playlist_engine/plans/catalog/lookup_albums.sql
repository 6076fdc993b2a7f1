SELECT
    resource_id AS requested_id,
    album_id AS id,
    album_name AS name,
    release_date,
    type,
    popularity,
    CASE WHEN json_type(doc, '$.artists') = 'ARRAY' THEN [
        CASE WHEN json_type(artist) = 'OBJECT' THEN {'name': artist ->> '$.name'} END
        FOR artist IN json_extract(doc, '$.artists[*]')
    ] END AS artists,
    CASE WHEN json_type(doc, '$.tracks') = 'OBJECT' THEN {
        'items': CASE WHEN json_type(doc, '$.tracks.items') = 'ARRAY' THEN [
            CASE WHEN json_type(slot) = 'OBJECT' THEN {'id': slot ->> '$.id'} END
            FOR slot IN json_extract(doc, '$.tracks.items[*]')
        ] END
    } END AS tracks
FROM latest_replies JOIN typed_albums USING (response_id)
WHERE resource_id IN (SELECT album_id FROM playlist_albums)
