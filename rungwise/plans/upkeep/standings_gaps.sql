WITH gaps AS (
    SELECT division, min(slot) AS gap_start, count(*) AS missing_slots,
        slot_before AS last_available, slot_after AS next_available
    FROM (${slot_grid}) WHERE NOT is_present GROUP BY ALL
), seen AS (
    SELECT DISTINCT division, username, date_trunc('minute', ts) AS polled FROM division_stats
)
SELECT g.*, count(b.username) AS shared_players
FROM gaps g
LEFT JOIN seen a ON a.division = g.division AND a.polled = g.last_available
LEFT JOIN seen b ON b.division = g.division AND b.polled = g.next_available
    AND b.username = a.username
GROUP BY ALL
