WITH earlier AS (${win_streaks}), all_games AS (
    SELECT * FROM games UNION ALL SELECT * FROM (${games_insert_if_absent})
), later AS (
    WITH games AS (FROM all_games) SELECT * FROM (${win_streaks})
)
SELECT username, division, streak_start,
    CASE WHEN earlier.streak IS NULL THEN 'added' WHEN later.streak IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    earlier.streak AS old_streak, later.streak AS new_streak
FROM earlier FULL JOIN later USING (username, division, streak_start)
WHERE username IS NOT NULL AND streak_start IS NOT NULL
    AND earlier.streak IS DISTINCT FROM later.streak
