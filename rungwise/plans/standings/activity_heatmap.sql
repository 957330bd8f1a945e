WITH pairs AS (
    SELECT level, username, ts + INTERVAL 1 HOUR AS shown,
        trophy::BIGINT - lag(trophy) OVER series AS gain,
        epoch_us(ts) - epoch_us(lag(ts) OVER series) AS micros
    FROM (${readings}) r JOIN divisions d ON d.id = r.division
    WHERE level IS NOT NULL
    WINDOW series AS (PARTITION BY division, username ORDER BY ts, r.id)
)
SELECT level, isodow(shown)::INT AS weekday, hour(shown)::INT AS hour, count(*) AS steps,
    count(*) FILTER (gain > 0) AS scoring_steps, scoring_steps / steps AS scoring_share,
    count(DISTINCT username) FILTER (gain > 0) AS scoring_players,
    coalesce(sum(gain) FILTER (gain > 0), 0)::BIGINT AS trophies_gained
FROM pairs
WHERE micros BETWEEN 1 AND 600000000
GROUP BY 1, 2, 3
