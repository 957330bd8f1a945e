SELECT division, username, ts, downtime,
    sum(downtime) OVER one_day::BIGINT AS downtime_1d, count(*) OVER one_day AS readings_1d,
    sum(downtime) OVER two_days::BIGINT AS downtime_2d, count(*) OVER two_days AS readings_2d
FROM (${stream_trophy_deltas})
WINDOW
    one_day AS (PARTITION BY division, username ORDER BY ts RANGE INTERVAL 1439 MINUTE PRECEDING),
    two_days AS (PARTITION BY division, username ORDER BY ts RANGE INTERVAL 2879 MINUTE PRECEDING)
