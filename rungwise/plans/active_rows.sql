-- The standings rows of the divisions being watched.
SELECT * FROM division_stats WHERE division IN (SELECT id FROM divisions WHERE is_active)
