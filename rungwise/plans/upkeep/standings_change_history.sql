WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY division, username ORDER BY ts, id) AS place,
        row_number() OVER (PARTITION BY division, username, trophy, ranking ORDER BY ts, id)
            AS alike
    FROM division_stats WHERE division IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL
)
SELECT division, username, row_number() OVER periods AS version, trophy, ranking,
    min(ts) AS valid_from, lead(min(ts)) OVER periods AS valid_to, count(*) AS readings
FROM numbered
GROUP BY division, username, trophy, ranking, place - alike
WINDOW periods AS (PARTITION BY division, username ORDER BY min(place))
