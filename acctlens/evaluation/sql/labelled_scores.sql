-- The usable scores, each with its account's outcome.
SELECT DISTINCT model_name, acct, prob, (acct IN (${alerted}))::INT AS label
FROM score_log
WHERE prob BETWEEN 0 AND 1
