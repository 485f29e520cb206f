WITH labelled AS (SELECT DISTINCT acct, (acct IN (${alerted}))::INT AS label FROM (${all_legs}))
SELECT *,
    count(*) FILTER (label = 1) OVER () AS positives,
    count(*) FILTER (label = 0) OVER () AS negatives,
    CASE label WHEN 1 THEN negatives / greatest(1, positives) ELSE 1 END AS weight
FROM labelled
