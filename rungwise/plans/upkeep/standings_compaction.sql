SELECT * FROM (${readings}) WHERE ranking IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY division, username, date_trunc('minute', ts))
