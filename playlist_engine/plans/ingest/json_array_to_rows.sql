SELECT origin_id AS batch_id, pos AS element_pos, * EXCLUDE (origin, origin_id, pos)
FROM typed_tracks
WHERE origin = 'batch'
