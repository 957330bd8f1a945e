-- Case folding is spelled out for Latin names only.
WITH lists AS (
    SELECT r.*, list_append(coalesce(d.players, []), r.username) AS names
    FROM (${parsed_runs}) r LEFT JOIN divisions d ON d.id = r.division
    WHERE r.is_active AND r.run_mode IS DISTINCT FROM 'standings'
), players AS (
    SELECT run_id, division, start_time, end_time, arg_max(name, place) AS username
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM lists)
    WHERE name IS NOT NULL
    GROUP BY run_id, division, start_time, end_time, replace(lower(name), 'ß', 'ss')
), months AS (
    SELECT run_id, division, username, date_trunc('month', start_time)::DATE AS month_start
    FROM players
    UNION
    SELECT run_id, division, username, date_trunc('month', end_time)::DATE FROM players
), wanted AS (
    SELECT *, 'https://api.ladder.example/pub/player/' || username || '/games/'
        || strftime(month_start, '%Y/%m') AS url
    FROM months
)
SELECT *, EXISTS (FROM game_archives a WHERE a.run_id = w.run_id AND a.url = w.url) AS landed
FROM wanted w
