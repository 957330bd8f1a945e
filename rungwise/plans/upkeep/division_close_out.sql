SELECT division, username, ts AS last_ts, trophy, ranking,
    min(ranking) OVER (PARTITION BY division, username) AS best_ranking,
    ts = max(ts) OVER (PARTITION BY division) AS in_last_snapshot,
    coalesce(is_active, false) AS was_active
FROM (${readings}) r JOIN divisions d ON d.id = r.division
WHERE ranking IS NOT NULL AND ts <= end_time AND end_time < (SELECT max(ts) FROM division_stats)
QUALIFY row_number() OVER (PARTITION BY division, username ORDER BY ts DESC, r.id DESC) = 1
