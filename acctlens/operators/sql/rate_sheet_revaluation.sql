WITH sheets AS (${read_rate_sheets})
SELECT names.file_name, acct,
    sum(amt_twd) AS current_total_twd,
    sum(txn_amt * coalesce(sheets.fx_factor, 1)) AS sheet_total_twd
FROM (SELECT *, unnest((SELECT list(DISTINCT file_name) FROM sheets)) AS file_name
    FROM (${all_legs})) names
LEFT JOIN sheets ON sheets.file_name = names.file_name AND currency = currency_type
GROUP BY ALL
