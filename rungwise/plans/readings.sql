-- The standings rows that say whose trophies were how high, and when.
SELECT * FROM division_stats
WHERE division IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL AND trophy IS NOT NULL
