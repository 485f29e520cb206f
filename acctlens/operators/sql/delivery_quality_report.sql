WITH ids AS (
    SELECT load_day, count(*) AS row_count,
        count(*) FILTER ('' IN (from_acct, to_acct)) AS blank_id_rows,
        count(*) FILTER (raw_from != from_acct OR raw_to != to_acct) AS misspelt_id_rows
    FROM (${cleaned_transfers})
    GROUP BY load_day
), others AS (
    SELECT load_day,
        count(*) FILTER (txn_amt IS NULL) AS no_amount_rows,
        count(*) FILTER (txn_amt < 0) AS negative_rows,
        count(*) FILTER (txn_date IS NULL) AS no_day_rows,
        count(*) FILTER (txn_date < load_day) AS late_rows,
        count(*) FILTER (txn_hour IS NULL) AS bad_time_rows,
        count(*) FILTER (factor IS NULL AND currency_type IS DISTINCT FROM 'TWD')
            AS unconverted_rows,
        count(*) FILTER (self_flag IS NULL) AS unknown_flag_rows
    FROM (${enrich_transfers}) LEFT JOIN (${quoted_factors}) USING (currency_type)
    GROUP BY load_day
)
FROM ids JOIN others USING (load_day)
