SELECT * EXCLUDE (id) FROM (${overview_by_id})
