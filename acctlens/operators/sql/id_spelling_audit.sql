WITH mentions AS (
    SELECT unnest([from_acct, to_acct]) AS acct, unnest([raw_from, raw_to]) AS raw
    FROM (${cleaned_transfers})
), marked AS (
    SELECT *, acct IN (SELECT acct FROM (${cleaned_alerts})) AS on_watchlist,
        raw IN (${alerted}) AS labelled
    FROM mentions
    WHERE acct != ''
)
SELECT acct, count(*) AS leg_count, count(DISTINCT raw) AS spellings,
    count(*) FILTER (raw != acct) AS misspelt_legs, on_watchlist,
    count(DISTINCT raw) FILTER (on_watchlist AND NOT labelled) AS missed_spellings
FROM marked
GROUP BY acct, on_watchlist
HAVING misspelt_legs > 0 OR missed_spellings > 0
