WITH counted AS (
    SELECT DISTINCT model_name, prob AS threshold,
        count(*) FILTER (label = 1) OVER flagged AS tp,
        count(*) FILTER (label = 0) OVER flagged AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model_name) - tp AS fn
    FROM (${labelled_scores})
    WINDOW flagged AS (PARTITION BY model_name ORDER BY prob DESC)
)
SELECT *, tp / (tp + fp) AS precision_at, tp / nullif(tp + fn, 0) AS recall_at,
    2 * tp / (2 * tp + fp + fn) AS f1,
    row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM counted
