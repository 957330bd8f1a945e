-- What each hourly point went on to gain in one and in three hours: the truth for the forecasts.
WITH points AS (
    SELECT division, username, date_trunc('hour', ts) AS hour_start,
        last(trophy ORDER BY ts, id) AS score
    FROM (${readings}) GROUP BY ALL
)
SELECT a.division, a.username, a.hour_start, hours_ahead, b.score::BIGINT - a.score AS gain
FROM (SELECT *, unnest([1, 3]) AS hours_ahead FROM points) a
JOIN points b ON b.division = a.division AND b.username = a.username
    AND b.hour_start = a.hour_start + to_hours(hours_ahead)
