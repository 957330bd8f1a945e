-- Each distinct page with its list of entries, and why it is unsound, if it is.
WITH attributes AS (
    SELECT *, regexp_extract(
        regexp_extract(html, '<\w+\s(?:[^<>]*\s)?id=["'']leagues-division["''][^<>]*>'),
        '\sdata-json=("[^"]*"|''[^'']*'')', 1)[2:-2] AS encoded
    FROM (SELECT DISTINCT * FROM standings_pages)
), documents AS (
    SELECT *, encoded
            .regexp_replace('&quot;|&#34;|&#x22;', '"', 'g')
            .regexp_replace('&apos;|&#39;|&#x27;', '''', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS decoded,
        CASE WHEN json_valid(decoded) THEN decoded::JSON END AS doc
    FROM attributes
), listed AS (
    SELECT *, list_transform(json_extract(doc, '$.divisionData.standings[*]'), lambda e: {
        'username': CASE WHEN json_type(e, '/username') = 'VARCHAR' THEN e ->> '/username' END,
        'trophy': CASE WHEN json_extract(e, '/stats/trophyCount') SIMILAR TO '-?\d+|"\d+"'
            THEN try_cast(e ->> '/stats/trophyCount' AS INT) END,
        'ranking': CASE WHEN json_extract(e, '/stats/ranking') SIMILAR TO '-?\d+|"\d+"'
            THEN try_cast(e ->> '/stats/ranking' AS INT) END
    }) AS entries
    FROM documents
)
SELECT page_id, run_id, fetched_at, split_part(url, '/', -1) AS division, entries, CASE
    WHEN html IS NULL THEN 'missing'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN json_type(doc, '/divisionData/standings') IS DISTINCT FROM 'ARRAY' THEN 'incomplete'
    WHEN len(list_filter(entries,
        lambda e: e.username IS NULL OR e.trophy IS NULL OR e.ranking IS NULL)) > 0
            THEN 'incomplete'
    END AS reason
FROM listed
