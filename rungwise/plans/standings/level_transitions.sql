WITH memberships AS (
    SELECT DISTINCT lower(username) AS player, level, start_time
    FROM division_stats s JOIN divisions d ON d.id = s.division
    WHERE username IS NOT NULL AND level IS NOT NULL AND start_time IS NOT NULL
), moves AS (
    SELECT a.start_time AS week_start, a.level AS from_level,
        coalesce(b.level, '(unseen)') AS to_level, count(DISTINCT a.player) AS players
    FROM memberships a
    LEFT JOIN memberships b ON b.player = a.player AND b.start_time = a.start_time + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT *, players / (
    SELECT count(*) FROM memberships WHERE start_time = week_start AND level = from_level) AS share
FROM moves
