-- The values that a column may hold, in whichever tested table it occurs.
SELECT * FROM (VALUES
    ('time_class', ['rapid', 'bullet', 'blitz', 'daily']),
    ('rules', ['bughouse', 'kingofthehill', 'chess', 'chess960', 'threecheck']),
    ('user_color', ['white', 'black']),
    ('is_most_recent', ['0', '1']),
    ('downtime', ['0', '5'])
) AS lists (column_name, accepted)
