WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_name ORDER BY prob)
            + (count(*) OVER (PARTITION BY model_name, prob) - 1) / 2 AS mean_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY prob DESC) AS precision_at
    FROM (${labelled_scores})
)
SELECT model_name, count(*) AS scored, count(*) FILTER (label = 1) AS positives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * (scored - positives), 0) AS roc_auc,
    avg(precision_at) FILTER (label = 1) AS average_precision,
    count(*) FILTER (prob >= 0.5 AND label = 1) AS tp,
    count(*) FILTER (prob >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (prob < 0.5 AND label = 1) AS fn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    avg(-ln(greatest(CASE label WHEN 1 THEN prob ELSE 1 - prob END, 1e-15))) AS log_loss
FROM ranked
GROUP BY model_name
