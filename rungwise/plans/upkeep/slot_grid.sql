-- Every five-minute slot of the active divisions, with the nearest present slots on both sides.
WITH minutes AS (
    SELECT DISTINCT division, date_trunc('minute', ts) AS polled
    FROM (${active_rows}) WHERE ts IS NOT NULL
), slots AS (
    SELECT division, unnest(generate_series(min(polled), max(polled), INTERVAL 5 MINUTE)) AS slot
    FROM minutes GROUP BY division
), present AS (
    SELECT * FROM minutes INTERSECT SELECT * FROM slots
)
SELECT s.division, s.slot, earlier.polled AS slot_before, later.polled AS slot_after,
    earlier.polled = s.slot AS is_present
FROM slots s
ASOF LEFT JOIN present earlier ON earlier.division = s.division AND s.slot >= earlier.polled
ASOF LEFT JOIN present later ON later.division = s.division AND s.slot <= later.polled
