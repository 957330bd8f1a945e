WITH longest AS (
    SELECT * FROM (${win_runs})
    QUALIFY row_number() OVER (PARTITION BY division, username ORDER BY wins DESC, last_game_no) = 1
)
SELECT division, username, wins, first_win + INTERVAL 1 HOUR AS streak_start,
    last_win + INTERVAL 1 HOUR AS streak_end,
    rank() OVER (PARTITION BY division ORDER BY wins DESC)::INT AS place
FROM longest
