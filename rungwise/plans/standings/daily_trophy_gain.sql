WITH daily AS (
    SELECT division, username, (ts + INTERVAL 1 HOUR)::DATE AS day,
        first(trophy ORDER BY ts, id) AS first_trophy, last(trophy ORDER BY ts, id)
            AS closing_trophy
    FROM (${readings}) GROUP BY ALL
), gains AS (
    SELECT division, username, day, closing_trophy, closing_trophy::BIGINT - coalesce(
        lag(closing_trophy) OVER (PARTITION BY division, username ORDER BY day), first_trophy)
            AS gain
    FROM daily
)
SELECT *, rank() OVER (PARTITION BY division, day ORDER BY gain DESC)::INT AS gain_rank FROM gains
