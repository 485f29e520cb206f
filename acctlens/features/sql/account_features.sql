SELECT *, (acct IN (${alerted}))::INT AS label FROM (${batch_features})
