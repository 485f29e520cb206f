-- The transfers with cleaned ids, and the ids as they were in raw_from and raw_to.
WITH spellings AS (SELECT unnest([from_acct, to_acct]) AS raw FROM transfers),
cleaned AS (${cleaned_spellings})
SELECT
    t.* REPLACE (coalesce(sender.clean, '') AS from_acct, coalesce(receiver.clean, '') AS to_acct),
    t.from_acct AS raw_from, t.to_acct AS raw_to
FROM (${typed_transfers}) t
LEFT JOIN cleaned sender ON sender.raw = t.from_acct
LEFT JOIN cleaned receiver ON receiver.raw = t.to_acct
