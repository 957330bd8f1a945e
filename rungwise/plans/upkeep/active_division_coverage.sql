WITH extents AS (
    SELECT division, date_trunc('minute', min(ts)) AS first_minute,
        date_trunc('minute', max(ts)) AS last_minute,
        count(DISTINCT date_trunc('minute', ts)) AS polled_minutes
    FROM division_stats GROUP BY division
)
SELECT d.id AS division, first_minute, last_minute, count(slot) AS slots,
    count(*) FILTER (is_present) AS present_slots,
    coalesce(polled_minutes, 0) - present_slots AS off_slot_minutes,
    present_slots / nullif(slots, 0) AS coverage
FROM divisions d
LEFT JOIN extents e ON e.division = d.id
LEFT JOIN (${slot_grid}) g ON g.division = d.id
WHERE is_active
GROUP BY d.id, first_minute, last_minute, polled_minutes
