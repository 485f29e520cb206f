SELECT (3 - bit_count(grouping(route, txn_date, channel_type)))::INT AS depth,
    route, txn_date, channel_type,
    count(*) AS txn_count,
    coalesce(sum(txn_amt * coalesce(factor, 1)), 0) AS amt_twd_sum
FROM (${route_transactions}) LEFT JOIN (${quoted_factors}) USING (currency_type)
GROUP BY ROLLUP (route, txn_date, channel_type)
HAVING txn_count > 0
