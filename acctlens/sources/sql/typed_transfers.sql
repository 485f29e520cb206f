-- The transfers with NaN amounts made null.
SELECT * REPLACE (CASE WHEN NOT isnan(txn_amt) THEN txn_amt END AS txn_amt) FROM transfers
