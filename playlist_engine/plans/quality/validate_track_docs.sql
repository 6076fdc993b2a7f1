SELECT doc_id, rule_name
FROM (
    SELECT doc_id, unnest([
        CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
        CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
        CASE WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration' END,
        CASE WHEN popularity < 0 OR popularity > 100 THEN 'bad_popularity' END,
        CASE WHEN artists[1].name IS NULL THEN 'no_artist' END,
        CASE WHEN coalesce(album.id, '') = '' THEN 'no_album' END,
        CASE WHEN album.release_date IS NOT NULL AND release_year IS NULL
            THEN 'bad_release_date' END
    ]) AS rule_name
    FROM track_docs LEFT JOIN release_years ON date_text = album.release_date
)
WHERE rule_name IS NOT NULL
