-- Every tested value of the stored tables, as text.
SELECT * FROM (SELECT 'divisions' AS table_name, id AS row_id,
        COLUMNS(* EXCLUDE (players))::VARCHAR FROM divisions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
UNION ALL
SELECT * FROM (SELECT 'division_stats' AS table_name, id::VARCHAR AS row_id,
        COLUMNS(*)::VARCHAR FROM division_stats)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
UNION ALL
SELECT * FROM (SELECT 'games' AS table_name, id AS row_id,
        COLUMNS(* EXCLUDE (division, opening, opening_code))::VARCHAR FROM games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
