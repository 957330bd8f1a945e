SELECT id, division, username, white_username, white_rating, white_result,
    black_username, black_rating, black_result, url, time_control, time_class, rules,
    end_time + INTERVAL 1 HOUR AS end_time,
    user_color, user_rating, user_result, opponent_rating, opponent_result,
    opening, opening_code, name AS opening_short
FROM (${user_sides}) LEFT JOIN openings ON code = if(rules = 'chess', opening_code, NULL)
