-- The AUC comes from the rank sum of the positives, with tied values sharing their mean rank.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value::FLOAT NULLS LAST)
        + (count(*) OVER (PARTITION BY feature, value::FLOAT) - 1) / 2 AS mean_rank
    FROM (${labelled_feature_values})
)
SELECT feature,
    count(value) FILTER (label = 1) AS positives,
    count(value) FILTER (label = 0) AS negatives,
    (sum(mean_rank) FILTER (label = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY feature
