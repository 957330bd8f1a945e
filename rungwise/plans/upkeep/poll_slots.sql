SELECT division, slot AS ts, is_present, slot_before AS last_available, slot_after AS next_available
FROM (${slot_grid})
