WITH batch AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${batch_features}))
    UNPIVOT INCLUDE NULLS (one FOR feature IN (COLUMNS(* EXCLUDE (acct))))
), on_demand AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${on_demand_features}))
    UNPIVOT INCLUDE NULLS (other FOR feature IN (COLUMNS(* EXCLUDE (acct))))
), paired AS (
    SELECT *, try_cast(one AS DOUBLE) AS a, try_cast(other AS DOUBLE) AS b
    FROM batch JOIN on_demand USING (acct, feature)
)
SELECT feature, count(*) AS accounts,
    count(*) FILTER ((one IS NULL) != (other IS NULL)) AS null_mismatches,
    count(*) FILTER (CASE feature WHEN 'channel_type_mode' THEN one != other
        ELSE abs(a - b) > 1e-9 * greatest(1, abs(a), abs(b)) END) AS value_mismatches
FROM paired
GROUP BY feature
