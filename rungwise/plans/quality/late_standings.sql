WITH delays AS (
    SELECT division, epoch_us(max(ts) OVER (PARTITION BY division ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) AS micros
    FROM division_stats WHERE division IS NOT NULL AND ts IS NOT NULL
)
SELECT division, count(*) AS total_rows, count(*) FILTER (micros > 0) AS late_rows,
    count(*) FILTER (micros > 3600e6) AS late_over_hour,
    count(*) FILTER (micros > 86400e6) AS late_over_day,
    coalesce(max(micros) FILTER (micros > 0) // 1000000, 0) AS max_delay_seconds
FROM delays
GROUP BY division
