SELECT * EXCLUDE (load_day), count(*) AS copies, count(DISTINCT load_day) AS deliveries,
    min(load_day) AS first_load_day, max(load_day) AS last_load_day
FROM (${typed_transfers})
GROUP BY ALL
HAVING copies > 1
