WITH lines AS (
    SELECT id, unnest(split(pgn, chr(10))) AS line,
        generate_subscripts(split(pgn, chr(10)), 1) AS place
    FROM (${first_sightings})
)
SELECT id, regexp_extract(line, '^\[([A-Za-z0-9]+) ', 1) AS tag,
    arg_min(regexp_extract(line, '^\[[A-Za-z0-9]+ "(.*)"\]', 1), place) AS tag_value,
    count(*)::INT AS occurrences
FROM lines
WHERE regexp_matches(line, '^\[[A-Za-z0-9]+ ".*"\]')
GROUP BY id, tag
