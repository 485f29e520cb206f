WITH tally AS (
    SELECT model_name, prob, label, count(*) AS accounts FROM (${labelled_scores}) GROUP BY ALL
), placed AS (
    -- For each score of one class, the share of the other class that it is rightly ranked against.
    SELECT own.model_name, own.label, own.accounts,
        sum(other.accounts * (1 + sign(own.prob - other.prob) * (own.label - other.label)) / 2)
            / sum(other.accounts) AS share
    FROM tally own
    LEFT JOIN tally other ON other.model_name = own.model_name AND other.label = 1 - own.label
    GROUP BY own.model_name, own.label, own.prob, own.accounts
), measured AS (
    SELECT model_name, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives, avg(share) FILTER (label = 1) AS roc_auc,
        sqrt(var_samp(share) FILTER (label = 1) / positives
            + var_samp(share) FILTER (label = 0) / negatives) AS standard_error
    FROM (SELECT *, unnest(range(accounts)) FROM placed)
    GROUP BY model_name
)
SELECT *,
    CASE WHEN standard_error >= 0 THEN greatest(roc_auc - 1.96 * standard_error, 0) END AS auc_low,
    CASE WHEN standard_error >= 0 THEN least(roc_auc + 1.96 * standard_error, 1) END AS auc_high
FROM measured
