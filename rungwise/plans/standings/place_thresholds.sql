WITH closing AS (
    SELECT level, division, ranking, trophy
    FROM (${readings}) r JOIN divisions d ON d.id = r.division
    WHERE ranking IS NOT NULL AND level IS NOT NULL
        AND end_time < (SELECT max(ts) FROM division_stats)
        AND ts BETWEEN end_time - INTERVAL 1 DAY AND end_time
    QUALIFY ts = max(ts) OVER (PARTITION BY division)
)
SELECT level, ranking, count(*) AS divisions, min(enough) AS lowest_trophy,
    avg(enough) AS mean_trophy, max(enough) AS highest_trophy
FROM (SELECT level, division, ranking, min(trophy) AS enough FROM closing GROUP BY ALL)
GROUP BY level, ranking
