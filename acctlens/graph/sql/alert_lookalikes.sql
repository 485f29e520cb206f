WITH links AS (
    SELECT from_acct AS acct, to_acct AS partner FROM transfers WHERE from_acct != to_acct
    UNION SELECT to_acct, from_acct FROM transfers WHERE from_acct != to_acct
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY acct) AS degree, acct IN (${alerted}) AS is_alerted
    FROM links
), pairs AS (
    SELECT one.acct, other.acct AS alerted_acct, count(*) AS shared_count,
        count(*) / (one.degree + other.degree - count(*)) AS similarity
    FROM edges one JOIN edges other USING (partner)
    WHERE other.is_alerted AND NOT one.is_alerted
    GROUP BY one.acct, other.acct, one.degree, other.degree
    HAVING count(*) >= 2
)
FROM pairs QUALIFY row_number() OVER (PARTITION BY acct ORDER BY similarity DESC, alerted_acct) = 1
