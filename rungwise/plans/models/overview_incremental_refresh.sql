WITH merged_divisions AS (${division_upsert}), all_standings AS (
    SELECT * FROM division_stats
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM division_stats)
            + row_number() OVER (ORDER BY page_id, position),
        ts, division, username, trophy, ranking
    FROM (${snapshot_rows})
)
SELECT * FROM (
    WITH divisions AS (FROM merged_divisions), division_stats AS (FROM all_standings)
    SELECT * FROM (${standings_overview})
)
