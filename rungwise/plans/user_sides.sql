-- Games with the values of the user's side and of the other one.
SELECT *,
    if(white_username = username, 'white', 'black') AS user_color,
    if(white_username = username, white_rating, black_rating) AS user_rating,
    if(white_username = username, white_result, black_result) AS user_result,
    if(white_username = username, black_rating, white_rating) AS opponent_rating,
    if(white_username = username, black_result, white_result) AS opponent_result
FROM games
