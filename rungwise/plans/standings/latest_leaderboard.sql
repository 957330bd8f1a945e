WITH newest AS (
    SELECT r.*, description FROM (${readings}) r JOIN divisions d ON d.id = r.division
    WHERE is_active AND ranking IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY division)
), kept AS (
    SELECT * FROM newest QUALIFY id = max(id) OVER (PARTITION BY division, username)
)
SELECT division, username, description, date_trunc('minute', ts) + INTERVAL 1 HOUR AS ts,
    ranking, trophy, max(trophy) OVER (PARTITION BY division) - trophy::BIGINT AS behind_leader,
    (SELECT min(o.trophy) FROM kept o WHERE o.division = k.division AND o.trophy > k.trophy)
        - trophy::BIGINT AS behind_next
FROM kept k
