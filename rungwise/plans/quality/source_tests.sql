-- Holds for tables that have rows.
WITH cells AS (${source_cells})
SELECT *, failures = 0 AS passed FROM (
    ${cell_tests}
    UNION ALL
    SELECT table_name, 'id', 'unique', count(cell) FILTER (copies > 1)
    FROM (SELECT table_name, cell, count(*) AS copies FROM cells WHERE column_name = 'id'
        GROUP BY ALL)
    GROUP BY table_name
)
