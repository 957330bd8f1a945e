WITH records AS (
    SELECT white_result, black_result, split(replace(pgn, chr(13), ''), chr(10)) AS lines
    FROM (${first_sightings}) WHERE rules = 'chess'
), played AS (
    SELECT white_result, black_result, list_filter(
        regexp_split_to_array(regexp_replace(
            array_to_string(lines[list_position(lines, '') + 1:], ' '), '\{[^}]*\}', ' ', 'g'),
            '\s+'),
        lambda word: word NOT SIMILAR TO '\d+\.+' AND word NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')
    ) AS line
    FROM records
), beginnings AS (
    SELECT *, unnest(generate_series(1, least(len(line), 6)))::INT AS depth
    FROM played WHERE line IS NOT NULL
)
SELECT array_to_string(line[:depth], ' ') AS moves, depth, count(*) AS games,
    count(*) FILTER (white_result = 'win') AS white_wins,
    count(*) FILTER (black_result = 'win') AS black_wins
FROM beginnings
GROUP BY moves, depth
