FROM (${batch_features})
JOIN (SELECT acct, max(load_day) AS last_load_day FROM (${all_legs}) GROUP BY acct) USING (acct)
