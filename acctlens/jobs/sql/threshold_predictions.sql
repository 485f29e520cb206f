SELECT model_name, acct, prob, (prob >= 0.5)::INT AS label,
    count(*) FILTER (prob >= 0.5) OVER (PARTITION BY model_name) AS flagged,
    count(*) OVER (PARTITION BY model_name) AS scored
FROM (SELECT DISTINCT * FROM score_log WHERE prob BETWEEN 0 AND 1)
