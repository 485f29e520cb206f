SELECT feature, label, count(*) AS accounts, count(*) - count(value) AS null_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM (${labelled_feature_values})
GROUP BY feature, label
