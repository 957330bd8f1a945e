SELECT date_trunc('minute', ts) + INTERVAL 1 HOUR AS ts, division, username, ranking, trophy
FROM (${active_rows})
