SELECT t.*, CASE
    WHEN from_acct = to_acct THEN 'loop' WHEN from_acct = acct THEN 'out' ELSE 'in' END AS direction
FROM (${typed_transfers}) t JOIN (${roster_head}) ON acct IN (from_acct, to_acct)
