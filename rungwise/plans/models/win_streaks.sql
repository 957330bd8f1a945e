WITH played AS (
    SELECT username, division, end_time, user_result, coalesce(end_time, 'infinity') AS moment
    FROM (${user_sides}) WHERE division IN (SELECT id FROM divisions WHERE is_active)
), numbered AS (
    SELECT *, (
        SELECT count(*) FROM played b
        WHERE b.username IS NOT DISTINCT FROM g.username AND b.division = g.division
            AND b.user_result <> 'win' AND b.moment <= g.moment) AS breaks
    FROM played g
)
SELECT username, division, count(*) AS streak, min(end_time) + INTERVAL 1 HOUR AS streak_start
FROM numbered
GROUP BY username, division, breaks
HAVING streak >= 2
