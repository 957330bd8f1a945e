WITH kept AS (
    SELECT division, username, date_trunc('minute', r.ts) + INTERVAL 1 HOUR AS ts,
        arg_max(trophy, id) AS trophy
    FROM (${readings}) r WHERE division IN (SELECT id FROM divisions WHERE is_active)
    GROUP BY ALL
)
SELECT k.*, k.trophy::BIGINT - c.trophy AS delta_60min,
    if(k.trophy = a.trophy AND k.trophy = b.trophy, 5, 0) AS downtime
FROM kept k
LEFT JOIN kept a ON a.division = k.division AND a.username = k.username
    AND a.ts + to_minutes(5) = k.ts
LEFT JOIN kept b ON b.division = k.division AND b.username = k.username
    AND b.ts + to_minutes(15) = k.ts
LEFT JOIN kept c ON c.division = k.division AND c.username = k.username
    AND c.ts + to_minutes(60) = k.ts
