WITH first_pages AS (
    SELECT run_id, arg_min(len(entries), page_id) AS entries
    FROM (${parsed_pages}) WHERE reason IS NULL GROUP BY run_id
), added AS (
    SELECT run_id, count(*) AS games
    FROM (
        SELECT first(run_id ORDER BY run_at, run_id) AS run_id FROM (${absent_entries}) GROUP BY id
    )
    GROUP BY run_id
)
SELECT run_id, division,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN is_active THEN 'loaded'
        ELSE 'inactive' END AS status,
    CASE WHEN is_active AND run_mode IS DISTINCT FROM 'games' THEN coalesce(entries, 0)
        ELSE 0 END AS standings_added,
    coalesce(games, 0) AS games_added
FROM (${parsed_runs}) LEFT JOIN first_pages USING (run_id) LEFT JOIN added USING (run_id)
