-- The overview, with the id of the standings row behind each of its rows.
WITH polls AS (
    SELECT * REPLACE (date_trunc('minute', ts) + INTERVAL 1 HOUR AS ts) FROM (${active_rows})
)
SELECT p.id, p.ts, p.division, p.username, p.ranking, p.trophy,
    if(p.ts = max(p.ts) OVER (PARTITION BY p.division), 1, 0) AS is_most_recent,
    if(p.trophy = a.trophy AND p.trophy = b.trophy, 5, 0) AS downtime,
    p.trophy::BIGINT - c.trophy AS delta_60min,
    p.trophy::BIGINT - d.trophy AS delta_1d,
    p.trophy::BIGINT - e.trophy AS delta_2d,
    sum(downtime) OVER (series ROWS 288 PRECEDING)::BIGINT AS downtime_1d,
    sum(downtime) OVER (series ROWS 576 PRECEDING)::BIGINT AS downtime_2d
FROM polls p
LEFT JOIN polls a ON a.division = p.division AND a.username = p.username
    AND a.ts + to_minutes(5) = p.ts
LEFT JOIN polls b ON b.division = p.division AND b.username = p.username
    AND b.ts + to_minutes(15) = p.ts
LEFT JOIN polls c ON c.division = p.division AND c.username = p.username
    AND c.ts + to_minutes(60) = p.ts
LEFT JOIN polls d ON d.division = p.division AND d.username = p.username
    AND d.ts + to_minutes(1440) = p.ts
LEFT JOIN polls e ON e.division = p.division AND e.username = p.username
    AND e.ts + to_minutes(2880) = p.ts
WINDOW series AS (
    PARTITION BY p.division, p.username ORDER BY p.ts NULLS LAST, p.id, a.id, b.id, c.id, d.id,
    e.id)
QUALIFY p.ranking <= 20 OR p.username = 'AmberHeron7'
