WITH newest AS (
    SELECT lower(split_part(url, '/', -4)) AS player,
        split_part(url, '/', -2) || '-' || split_part(url, '/', -1) AS month,
        first(archive_id ORDER BY fetched_at DESC, archive_id DESC) AS archive_id
    FROM game_archives
    WHERE url SIMILAR TO '.*/player/[^/]+/games/\d{4}/\d\d'
        AND json_type(CASE WHEN json_valid(body) THEN body::JSON END, '/games') = 'ARRAY'
    GROUP BY ALL
)
SELECT player, month, id, archive_id, end_time, time_class, rules,
    white_username, white_rating, white_result, black_username, black_rating, black_result
FROM newest JOIN (${parsed_entries}) USING (archive_id)
WHERE sound
QUALIFY row_number() OVER (PARTITION BY archive_id, id ORDER BY position) = 1
