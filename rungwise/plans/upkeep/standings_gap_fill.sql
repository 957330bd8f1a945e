WITH seen AS (
    SELECT division, username, trophy::BIGINT AS score, date_trunc('minute', ts) AS polled
    FROM division_stats
), filled AS (
    SELECT g.division, slot AS ts, a.username,
        (b.score - a.score) * date_diff('minute', slot_before, slot) AS scaled,
        date_diff('minute', slot_before, slot_after) AS span,
        (a.score + scaled // span - if(scaled % span < 0, 1, 0))::INT AS trophy
    FROM (${slot_grid}) g
    JOIN seen a ON a.division = g.division AND a.polled = slot_before
    JOIN seen b ON b.division = g.division AND b.polled = slot_after AND b.username = a.username
    WHERE NOT is_present
)
SELECT division, ts, username, trophy, row_number() OVER (
    PARTITION BY division, ts ORDER BY trophy DESC NULLS FIRST, username)::INT AS ranking
FROM filled
