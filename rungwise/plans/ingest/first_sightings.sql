-- Each archived game once, as the first sound entry that landed for it.
SELECT * FROM (${parsed_entries}) WHERE sound
QUALIFY row_number() OVER (PARTITION BY id ORDER BY archive_id, position) = 1
