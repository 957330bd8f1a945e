WITH used AS (
    SELECT * FROM (${readings}) WHERE division IN (SELECT id FROM divisions WHERE is_active)
), targets AS (
    SELECT id, division, username, unnest([1, 24, 48]) AS hours_back, ts FROM used
), bases AS (
    SELECT t.id, hours_back, first(b.trophy ORDER BY
        abs(epoch_us(b.ts) - epoch_us(t.ts - to_hours(hours_back))), b.ts, b.id DESC) AS base
    FROM targets t JOIN used b USING (division, username)
    WHERE abs(epoch_us(b.ts) - epoch_us(t.ts) + hours_back * 3600000000) <= 600000000
    GROUP BY t.id, hours_back
)
SELECT id, division, username, ts, trophy,
    trophy::BIGINT - max(base) FILTER (hours_back = 1) AS delta_60min,
    trophy::BIGINT - max(base) FILTER (hours_back = 24) AS delta_1d,
    trophy::BIGINT - max(base) FILTER (hours_back = 48) AS delta_2d
FROM used LEFT JOIN bases USING (id)
GROUP BY id, division, username, ts, trophy
