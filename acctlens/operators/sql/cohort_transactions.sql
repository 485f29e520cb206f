FROM (${typed_transfers}) WHERE from_acct IN (${cohort}) OR to_acct IN (${cohort})
