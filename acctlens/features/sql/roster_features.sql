FROM acct_roster LEFT JOIN (${on_demand_features}) USING (acct) WHERE acct IS NOT NULL
