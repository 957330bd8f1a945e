WITH lines AS (
    SELECT regexp_extract_all(
        regexp_replace(line_text, '\r\z', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM opening_lines
    WHERE line_no > (SELECT min(line_no) FROM opening_lines)
), records AS (
    SELECT list_transform(raw,
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM lines WHERE len(raw) = 2
)
SELECT fields[1] AS code, fields[2] AS name, o.name AS previous_name
FROM records LEFT JOIN openings o ON o.code = fields[1]
