-- The standings rows of all sound pages. Their ids are free, and so are left out.
SELECT page_id, generate_subscripts(entries, 1)::INT AS position, fetched_at AS ts, division,
    unnest(entries, recursive := true)
FROM (${parsed_pages})
WHERE reason IS NULL
