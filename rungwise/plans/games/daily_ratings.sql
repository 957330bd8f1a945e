WITH daily AS (
    SELECT username, rules, time_class, (end_time + INTERVAL 1 HOUR)::DATE AS day, count(*)
        AS games,
        first(user_rating ORDER BY end_time, id) AS first_rating, max(user_rating) AS high_rating,
        min(user_rating) AS low_rating, last(user_rating ORDER BY end_time, id) AS last_rating
    FROM (${user_sides})
    WHERE username IS NOT NULL AND rules IS NOT NULL AND time_class IS NOT NULL
        AND end_time IS NOT NULL AND user_rating IS NOT NULL
    GROUP BY ALL
)
SELECT *, last_rating::BIGINT
    - lag(last_rating) OVER (PARTITION BY username, rules, time_class ORDER BY day) AS rating_change
FROM daily
