WITH recent AS (
    SELECT r.*, epoch(date_trunc('second', ts))::BIGINT AS polled,
        epoch(date_trunc('second', end_time))::BIGINT AS deadline
    FROM (${readings}) r JOIN divisions d ON d.id = r.division
    WHERE is_active AND end_time IS NOT NULL
    QUALIFY polled >= max(polled) OVER (PARTITION BY division, username) - 86400
), paces AS (
    SELECT division, username, last(trophy ORDER BY polled, id) AS score,
        score::HUGEINT - first(trophy ORDER BY polled, id) AS gain,
        nullif(max(polled) - min(polled), 0) AS elapsed,
        gain * greatest(deadline - max(polled), 0) AS scaled
    FROM recent GROUP BY division, username, deadline
), projections AS (
    SELECT division, username, score AS trophy, 3600 * gain / elapsed AS hourly_pace,
        (score + coalesce(scaled // elapsed - if(scaled % elapsed < 0, 1, 0), 0))::BIGINT
            AS projected_trophy
    FROM paces
)
SELECT *, rank() OVER (PARTITION BY division ORDER BY projected_trophy DESC)::INT AS projected_rank
FROM projections
