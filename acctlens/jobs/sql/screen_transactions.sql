SELECT (SELECT count(*) FROM (${build_watchlist})) AS watchlist_size,
    (SELECT count(*) FROM transfers) AS total_rows,
    count(*) FILTER (route = 'both') AS both_rows,
    count(*) FILTER (route = 'from_only') AS from_only_rows,
    count(*) FILTER (route = 'to_only') AS to_only_rows,
    count(*) FILTER (route = 'neither') AS neither_rows,
    count(*) AS check_sum
FROM (${route_transactions})
