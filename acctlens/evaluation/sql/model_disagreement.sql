WITH scores AS (SELECT *, prob >= 0.5 AS flags FROM (${labelled_scores}))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_accounts,
    count(*) FILTER (a.flags AND b.flags) AS both_flag,
    count(*) FILTER (a.flags > b.flags) AS only_a_flags,
    count(*) FILTER (a.flags < b.flags) AS only_b_flags,
    count(*) FILTER (a.flags > b.flags AND a.label = 1) AS only_a_hits,
    count(*) FILTER (a.flags < b.flags AND a.label = 1) AS only_b_hits,
    avg(abs(a.prob - b.prob)) AS mean_abs_diff
FROM scores a JOIN scores b ON a.acct = b.acct AND a.model_name < b.model_name
GROUP BY ALL
