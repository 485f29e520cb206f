WITH queue AS (
    SELECT model_name,
        (row_number() OVER (PARTITION BY model_name ORDER BY prob DESC, acct))::INT AS place,
        acct, prob
    FROM (${labelled_scores})
    WHERE label = 0
    QUALIFY place <= 100
), legs AS (SELECT *, partner IN (${alerted}) AS is_alerted FROM (${all_legs}))
SELECT queue.*, count(is_out) AS txn_count,
    coalesce(sum(amt_twd) FILTER (is_in), 0) AS incoming_amt_twd,
    coalesce(sum(amt_twd) FILTER (is_out), 0) AS outgoing_amt_twd,
    count(DISTINCT partner) FILTER (is_alerted) AS alerted_partners
FROM queue LEFT JOIN legs USING (acct)
GROUP BY ALL
