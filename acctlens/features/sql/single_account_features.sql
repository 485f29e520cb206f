SELECT * EXCLUDE (pos) FROM (${roster_head}) LEFT JOIN (${on_demand_features}) USING (acct)
