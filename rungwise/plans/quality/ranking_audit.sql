WITH ranked AS (
    SELECT * FROM division_stats
    WHERE division IS NOT NULL AND ts IS NOT NULL AND trophy IS NOT NULL AND ranking IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        FROM ranked o WHERE o.division = r.division AND o.ts = r.ts
            AND o.trophy < r.trophy AND o.ranking < r.ranking) AS outranked
    FROM ranked r
)
SELECT division, ts, count(*) AS entries, count(*) - count(DISTINCT ranking) AS repeated_ranks,
    greatest(max(ranking), 0) - count(DISTINCT ranking) FILTER (ranking >= 1) AS missing_ranks,
    count(*) FILTER (outranked) AS misplaced
FROM judged
GROUP BY division, ts
HAVING repeated_ranks > 0 OR missing_ranks > 0 OR misplaced > 0
