WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sightings
    FROM (${parsed_entries}) WHERE sound
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, archive_id DESC, position DESC) = 1
), compared AS (
    SELECT a.id, sightings, g.id IS NOT NULL AS is_stored, concat_ws(',',
        if(a.black_rating IS DISTINCT FROM g.black_rating, 'black_rating', NULL),
        if(a.black_result IS DISTINCT FROM g.black_result, 'black_result', NULL),
        if(a.black_username IS DISTINCT FROM g.black_username, 'black_username', NULL),
        if(a.end_time IS DISTINCT FROM g.end_time, 'end_time', NULL),
        if(a.rules IS DISTINCT FROM g.rules, 'rules', NULL),
        if(a.time_class IS DISTINCT FROM g.time_class, 'time_class', NULL),
        if(a.time_control IS DISTINCT FROM g.time_control, 'time_control', NULL),
        if(a.url IS DISTINCT FROM g.url, 'url', NULL),
        if(a.white_rating IS DISTINCT FROM g.white_rating, 'white_rating', NULL),
        if(a.white_result IS DISTINCT FROM g.white_result, 'white_result', NULL),
        if(a.white_username IS DISTINCT FROM g.white_username, 'white_username', NULL)) AS names
    FROM newest a LEFT JOIN games g ON g.id = a.id
)
SELECT id, sightings,
    CASE WHEN NOT is_stored THEN 'not_stored' WHEN names = '' THEN 'equal'
        ELSE 'different' END AS status,
    CASE WHEN is_stored THEN nullif(names, '') END AS differing
FROM compared
