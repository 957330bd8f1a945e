WITH kept AS (
    SELECT division, username, date_trunc('minute', ts) AS polled,
        arg_max(trophy, id)::BIGINT AS score
    FROM (${readings}) GROUP BY ALL
), guesses AS (
    SELECT span_minutes, abs(floor((a.score + b.score) / 2)::BIGINT - k.score) AS miss
    FROM (SELECT *, unnest([10, 30, 120]) AS span_minutes FROM kept) k
    JOIN kept a ON a.division = k.division AND a.username = k.username
        AND a.polled = k.polled - to_minutes(span_minutes // 2)
    JOIN kept b ON b.division = k.division AND b.username = k.username
        AND b.polled = k.polled + to_minutes(span_minutes // 2)
)
SELECT span_minutes, count(*) AS readings, avg(if(miss = 0, 1, 0)) AS exact_share,
    avg(miss) AS mean_error, max(miss) AS max_error
FROM guesses
GROUP BY span_minutes
