WITH transfers AS (${read_transfer_files})
SELECT file_name, route, count(*) AS row_count FROM (${route_transactions}) GROUP BY ALL
