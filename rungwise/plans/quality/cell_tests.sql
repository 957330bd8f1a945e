-- The not_null and accepted_values tests on a relation named cells.
SELECT table_name, column_name, 'not_null' AS test, count(*) - count(cell) AS failures
FROM cells GROUP BY table_name, column_name
UNION ALL
SELECT table_name, column_name, 'accepted_values',
    count(DISTINCT cell) FILTER (NOT list_contains(accepted, cell))
FROM cells JOIN (${accepted_values}) USING (column_name) GROUP BY table_name, column_name
