-- Games between two different, named players, with what white earns if both results are known.
SELECT lower(white_username) AS white, lower(black_username) AS black,
    white_result, black_result, end_time,
    CASE WHEN white_result IS NULL OR black_result IS NULL THEN NULL WHEN white_result = 'win'
        THEN 1
        WHEN black_result = 'win' THEN 0 ELSE 0.5 END::DOUBLE AS white_points
FROM games
WHERE lower(white_username) <> lower(black_username)
