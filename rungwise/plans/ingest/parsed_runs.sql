-- Each distinct run with the division that its response describes, and why it is unsound, if it is.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM import_runs)
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'missing'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(doc, '/division/name') = 'VARCHAR'
            AND json_type(doc, '/division/league/code') = 'VARCHAR'
            AND json_type(doc, '/division/league/name') = 'VARCHAR'
            AND json_type(doc, '/division/endTime') LIKE '%BIGINT'
            AND json_type(doc, '/division/year') LIKE '%BIGINT'
            AND json_type(doc, '/division/week') LIKE '%BIGINT'
            AND json_type(doc, '/division/inProgress') = 'BOOLEAN' THEN NULL
        ELSE 'incomplete' END AS reason,
        CASE WHEN reason IS NULL THEN doc -> '/division' END AS d
    FROM documents
)
SELECT run_id, fetched_at, username, run_mode, reason,
    substr(d ->> '/name', 2) AS division,
    d ->> '/league/code' AS level,
    (d ->> '/league/name') || ' - ' || (d ->> '/year') || ' Week ' || (d ->> '/week')
        AS description,
    (d ->> '/inProgress')::BOOLEAN AS is_active,
    make_timestamp(((d ->> '/endTime')::BIGINT - 604799) * 1000000) AS start_time,
    make_timestamp((d ->> '/endTime')::BIGINT * 1000000) AS end_time
FROM judged
