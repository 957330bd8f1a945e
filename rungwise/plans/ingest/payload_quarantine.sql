SELECT 'import_runs' AS feed, run_id AS record_id, 0 AS position, fetched_at, reason
FROM (${parsed_runs}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'standings_pages', page_id, 0, fetched_at, reason
FROM (${parsed_pages}) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'game_archives', archive_id, 0, fetched_at,
    if(body IS NULL, 'missing', 'unreadable')
FROM game_archives
WHERE json_type(CASE WHEN json_valid(body) THEN body::JSON END) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT 'game_archives', archive_id, position, fetched_at, 'incomplete'
FROM (${parsed_entries}) WHERE NOT sound
