SELECT division, username, date_trunc('minute', ts) AS poll_minute, count(*) AS copies,
    count(DISTINCT ts) AS polls, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT [trophy, ranking]) > 1 AS conflicting
FROM division_stats
WHERE division IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING copies > 1
