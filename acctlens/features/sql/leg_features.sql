-- The 28 features of each account in the relation "legs", separately for each value of "part".
WITH placed AS (
    SELECT *,
        txn_date - lag(txn_date) OVER (own ORDER BY txn_date) AS gap,
        max(txn_date) OVER own - txn_date AS age,
        median(amt_twd) OVER own + 3 * coalesce(stddev_samp(amt_twd) OVER own, 0) AS threshold,
        count(channel_type) OVER (PARTITION BY part, acct, channel_type) AS channel_legs
    FROM legs
    WINDOW own AS (PARTITION BY part, acct)
)
SELECT part, acct,
    count(*) AS txn_count,
    sum(amt_twd) AS total_amt_twd,
    avg(amt_twd) AS avg_amt_twd,
    max(amt_twd) AS max_amt_twd,
    stddev_samp(amt_twd) * (min(amt_twd) < max(amt_twd))::INT AS amt_twd_std,
    count(*) FILTER (amt_twd >= threshold - 1e-9 * abs(threshold)) AS big_amt_count_twd,
    count(*) FILTER (is_in) AS incoming_count,
    count(*) FILTER (is_out) AS outgoing_count,
    coalesce(sum(amt_twd) FILTER (is_in), 0) AS incoming_amt_twd_sum,
    coalesce(sum(amt_twd) FILTER (is_out), 0) AS outgoing_amt_twd_sum,
    incoming_count / nullif(outgoing_count, 0) AS incoming_outgoing_ratio,
    avg(txn_hour) AS hour_mean,
    count(*) FILTER (txn_hour <= 5) / count(*) AS night_ratio,
    avg(gap) AS interarrival_days_mean,
    stddev_samp(gap) * (min(gap) < max(gap))::INT AS interarrival_days_std,
    count(*) FILTER (age <= 7) AS txn_count_7d,
    coalesce(sum(amt_twd) FILTER (age <= 7), 0) AS amt_twd_sum_7d,
    count(*) FILTER (age <= 30) AS txn_count_30d,
    coalesce(sum(amt_twd) FILTER (age <= 30), 0) AS amt_twd_sum_30d,
    count(*) FILTER (age <= 90) AS txn_count_90d,
    coalesce(sum(amt_twd) FILTER (age <= 90), 0) AS amt_twd_sum_90d,
    count(DISTINCT channel_type) AS unique_channel,
    coalesce(first(channel_type ORDER BY channel_legs DESC, channel_type), 'UNK')
        AS channel_type_mode,
    count(DISTINCT partner) AS unique_counterparty,
    avg(self_flag) AS self_txn_ratio,
    count(*) FILTER (currency_type = 'TWD') / count(*) AS ratio_twd,
    count(*) FILTER (currency_type = 'USD') / count(*) AS ratio_usd,
    count(*) FILTER (coalesce(currency_type, '') NOT IN ('TWD', 'USD')) / count(*) AS ratio_other
FROM placed
GROUP BY part, acct
