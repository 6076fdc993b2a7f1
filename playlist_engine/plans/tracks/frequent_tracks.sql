SELECT item.id AS track_id, count(*) AS entries
FROM playlist_entries
WHERE item.id IS NOT NULL
GROUP BY item.id
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
