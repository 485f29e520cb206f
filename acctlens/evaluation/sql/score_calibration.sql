SELECT model_name, least(floor(10 * prob), 9)::INT AS band,
    count(*) AS accounts, count(*) FILTER (label = 1) AS positives,
    avg(prob) AS mean_prob, positives / accounts AS alert_rate, avg((prob - label) ** 2) AS brier
FROM (${labelled_scores})
GROUP BY model_name, band
