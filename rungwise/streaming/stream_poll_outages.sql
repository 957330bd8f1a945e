WITH polls AS (
    SELECT DISTINCT division, ts FROM (${active_rows}) WHERE ts IS NOT NULL
), silences AS (
    SELECT division, ts AS last_poll, lead(ts) OVER (PARTITION BY division ORDER BY ts)
        AS next_poll,
        epoch_us(coalesce(next_poll, max(ts) OVER ())) - epoch_us(ts) AS micros
    FROM polls
)
SELECT division, last_poll, next_poll, micros // 1000000 AS silent_seconds
FROM silences
WHERE micros > 900000000
