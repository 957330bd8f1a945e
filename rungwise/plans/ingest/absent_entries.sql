-- The sound entries that fall in the week of a run that fetches games, and are not stored yet.
SELECT e.id, e.username, r.division, e.white_username, e.white_rating, e.white_result,
    e.black_username, e.black_rating, e.black_result, e.url, e.time_control, e.time_class, e.rules,
    e.end_time, e.opening, e.opening_code,
    r.fetched_at AS run_at, run_id, e.archive_id, e.position
FROM (${parsed_entries}) e JOIN (${parsed_runs}) r USING (run_id)
WHERE e.sound AND r.is_active AND r.run_mode IS DISTINCT FROM 'standings'
    AND e.end_time BETWEEN r.start_time AND r.end_time
    AND e.id NOT IN (SELECT id FROM games)
