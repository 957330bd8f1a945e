SELECT r.run_id, division, count(DISTINCT page_id) AS attempts, min(p.fetched_at) AS first_page_at,
    count(page_id) = 0 AS missed
FROM (${parsed_runs}) r
LEFT JOIN standings_pages p ON p.run_id = r.run_id
    AND p.fetched_at BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 5 MINUTE
WHERE is_active AND run_mode IS DISTINCT FROM 'games'
GROUP BY r.run_id, division
