SELECT route, count(load_day) AS row_count, (SELECT count(*) FROM transfers) AS total_rows
FROM (SELECT unnest(['both', 'from_only', 'to_only', 'neither']) AS route)
LEFT JOIN (${route_transactions}) USING (route)
GROUP BY route
