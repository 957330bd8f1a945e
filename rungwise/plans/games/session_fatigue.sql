WITH sittings AS (
    SELECT *, count(*) FILTER (pause > 1200) OVER (
        PARTITION BY username, division ORDER BY end_time, id) AS breaks
    FROM (${game_pauses})
), scored AS (
    SELECT *,
        row_number() OVER (PARTITION BY username, division, breaks ORDER BY end_time, id)
            AS game_no,
        CASE WHEN user_result = 'win' THEN 1 WHEN opponent_result = 'win' THEN 0
            ELSE 0.5 END AS earned,
        1 / (1 + pow(10, (opponent_rating::BIGINT - user_rating) / 400)) AS expected
    FROM sittings
)
SELECT time_class, game_no, count(*) AS games, avg(earned) AS score,
    avg(expected) AS expected_score, avg(earned - expected) AS surplus
FROM scored
WHERE time_class IS NOT NULL AND expected IS NOT NULL
    AND white_result IS NOT NULL AND black_result IS NOT NULL
GROUP BY time_class, game_no
