SELECT acct, (row_number() OVER (PARTITION BY acct ORDER BY leg_count DESC, partner))::INT AS place,
    partner, leg_count, leg_count / sum(leg_count) OVER (PARTITION BY acct) AS leg_share,
    partner IN (${alerted}) AS partner_alerted
FROM (SELECT acct, partner, count(*) AS leg_count FROM (${all_legs}) GROUP BY ALL)
WHERE partner IS NOT NULL
QUALIFY place <= 3
