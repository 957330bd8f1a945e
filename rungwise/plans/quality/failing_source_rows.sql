SELECT table_name, row_id, column_name,
    if(cell IS NULL, 'not_null', 'accepted_values') AS test, cell AS bad_value
FROM (${source_cells}) LEFT JOIN (${accepted_values}) USING (column_name)
WHERE cell IS NULL OR NOT list_contains(accepted, cell)
