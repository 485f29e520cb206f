WITH cells AS (
    FROM (SELECT part, COLUMNS(* EXCLUDE (part, acct, channel_type_mode))::DOUBLE
        FROM (${population_features}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (part))))
), shares AS (
    SELECT *,
        count(value) FILTER (part = 'base') OVER so_far
            / nullif(count(value) FILTER (part = 'base') OVER whole, 0) AS base_share,
        count(value) FILTER (part = 'cohort') OVER so_far
            / nullif(count(value) FILTER (part = 'cohort') OVER whole, 0) AS cohort_share
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value::FLOAT)
)
SELECT feature,
    count(value) FILTER (part = 'base') AS base_count,
    count(value) FILTER (part = 'cohort') AS cohort_count,
    avg(value) FILTER (part = 'base') AS base_mean,
    avg(value) FILTER (part = 'cohort') AS cohort_mean,
    max(abs(base_share - cohort_share)) AS ks_distance
FROM shares
GROUP BY feature
