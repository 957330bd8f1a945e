-- The true counts that approx_distinct_players estimates.
SELECT coalesce(level, '(all)') AS level, coalesce(shown, '(all)') AS day, count(*) AS readings,
    count(DISTINCT lower(username)) AS players
FROM (
    SELECT level, username, strftime(ts + INTERVAL 1 HOUR, '%Y-%m-%d') AS shown
    FROM division_stats s JOIN divisions d ON d.id = s.division
    WHERE username IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
)
GROUP BY CUBE (level, shown)
