-- Each entry of each distinct archive as a game, and whether it is sound.
WITH lists AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$.games[*]') AS items
    FROM (SELECT DISTINCT * FROM game_archives)
), entries AS (
    SELECT archive_id, run_id, fetched_at, url AS archive_url,
        generate_subscripts(items, 1)::INT AS position, unnest(items) AS e
    FROM lists
), typed AS (
    SELECT * EXCLUDE (e),
        CASE WHEN json_type(e, '/uuid') = 'VARCHAR' THEN e ->> '/uuid' END AS id,
        CASE WHEN json_type(e, '/white/username') = 'VARCHAR'
            THEN e ->> '/white/username' END AS white_username,
        CASE WHEN json_extract(e, '/white/rating') SIMILAR TO '-?\d+|"\d+"'
            THEN try_cast(e ->> '/white/rating' AS INT) END AS white_rating,
        CASE WHEN json_type(e, '/white/result') = 'VARCHAR'
            THEN e ->> '/white/result' END AS white_result,
        CASE WHEN json_type(e, '/black/username') = 'VARCHAR'
            THEN e ->> '/black/username' END AS black_username,
        CASE WHEN json_extract(e, '/black/rating') SIMILAR TO '-?\d+|"\d+"'
            THEN try_cast(e ->> '/black/rating' AS INT) END AS black_rating,
        CASE WHEN json_type(e, '/black/result') = 'VARCHAR'
            THEN e ->> '/black/result' END AS black_result,
        CASE WHEN json_type(e, '/url') = 'VARCHAR' THEN e ->> '/url' END AS url,
        CASE WHEN json_type(e, '/time_control') = 'VARCHAR'
            THEN e ->> '/time_control' END AS time_control,
        CASE WHEN json_type(e, '/time_class') = 'VARCHAR' THEN e ->> '/time_class' END
            AS time_class,
        CASE WHEN json_type(e, '/rules') = 'VARCHAR' THEN e ->> '/rules' END AS rules,
        CASE WHEN json_type(e, '/end_time') LIKE '%BIGINT'
            THEN make_timestamp((e ->> '/end_time')::BIGINT * 1000000) END AS end_time,
        CASE WHEN json_type(e, '/pgn') = 'VARCHAR' THEN e ->> '/pgn' END AS pgn
    FROM entries
)
SELECT *,
    regexp_extract_all(archive_url, '.*/player/([^/]*)', 1)[1] AS username,
    replace(regexp_extract_all(
        pgn, '\[ECOUrl "https://www\.ladder\.example/openings/(.*)"\]', 1)[1], '-', ' ') AS opening,
    regexp_extract_all(pgn, '\[ECO "(.*)"\]', 1)[1] AS opening_code,
    id IS NOT NULL AND end_time IS NOT NULL
        AND white_username IS NOT NULL AND white_rating IS NOT NULL AND white_result IS NOT NULL
        AND black_username IS NOT NULL AND black_rating IS NOT NULL AND black_result IS NOT NULL
        AS sound
FROM typed
