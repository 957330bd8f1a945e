SELECT division, username, max(r.ts) AS ts, last(trophy ORDER BY r.ts, id) AS trophy,
    last(r.ranking ORDER BY r.ts, id) AS ranking, min(r.ranking) AS best_ranking,
    min(r.ts) AS first_seen, count(*) AS readings
FROM (${readings}) r
WHERE r.ranking IS NOT NULL AND division IN (SELECT id FROM divisions WHERE is_active)
GROUP BY division, username
