WITH edges AS (
    SELECT from_acct AS src, to_acct AS dst, count(*) AS weight,
        (src IN (${alerted}))::INT AS alerted
    FROM transfers
    WHERE from_acct != to_acct
    GROUP BY src, dst
)
SELECT a.src AS acct_a, b.src AS acct_b, c.src AS acct_c,
    least(a.weight, b.weight, c.weight) AS weakest_edge_count,
    a.alerted + b.alerted + c.alerted AS alerted_members
FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
