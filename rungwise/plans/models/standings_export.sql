SELECT row_number() OVER (ORDER BY division, o.ts DESC NULLS FIRST, ranking, username, trophy,
        delta_60min, is_most_recent, downtime, delta_1d, delta_2d, downtime_1d, downtime_2d
    ) AS line_no,
    division, strftime(o.ts, '%Y-%m-%dT%H:%M:%S') AS ts, username, trophy, ranking,
    delta_60min, is_most_recent, downtime, delta_1d, delta_2d, downtime_1d, downtime_2d
FROM (${standings_overview}) o
