WITH weekly AS (
    SELECT
        date_trunc('week', make_timestamp(epoch_us(added_at)))::DATE AS week_start,
        item.album.id AS album_id,
        count(DISTINCT playlist_id) AS playlists
    FROM playlist_entries
    WHERE item.album.id <> '' AND epoch_us(added_at) > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY playlists DESC, album_id) AS place
    FROM weekly
)
SELECT
    this.week_start, this.place::INT AS place, this.album_id, this.playlists,
    earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.album_id = this.album_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10
