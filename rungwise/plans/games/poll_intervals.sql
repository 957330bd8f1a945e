-- Every two consecutive readings of a lower-cased player in a division.
SELECT id AS reading_id, division, lower(username) AS player, lag(ts) OVER series AS from_ts,
    ts AS to_ts, trophy::BIGINT - lag(trophy) OVER series AS gain
FROM (${readings})
WINDOW series AS (PARTITION BY division, lower(username) ORDER BY ts, id)
QUALIFY from_ts IS NOT NULL
