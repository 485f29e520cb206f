WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, channel_type_mode ORDER BY prob)
        + (count(*) OVER (PARTITION BY model_name, channel_type_mode, prob) - 1) / 2 AS mean_rank
    FROM (${labelled_scores}) JOIN (${batch_features}) USING (acct)
)
SELECT model_name, channel_type_mode, count(*) AS scored, count(*) FILTER (label = 1) AS positives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * (scored - positives), 0) AS roc_auc,
    coalesce(2 * count(*) FILTER (prob >= 0.5 AND label = 1)
        / nullif(count(*) FILTER (prob >= 0.5) + positives, 0), 0) AS f1
FROM ranked
GROUP BY model_name, channel_type_mode
