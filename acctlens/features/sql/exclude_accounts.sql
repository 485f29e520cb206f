FROM (${account_features}) WHERE acct NOT IN (${cohort})
