WITH specs AS (
    SELECT file_name, try_cast(body AS JSON) AS spec,
        coalesce(json_extract_string(spec, '$.features.numeric[*]'), []) AS numbers,
        numbers || coalesce(json_extract_string(spec, '$.features.categorical[*]'), []) AS listed,
        coalesce(json_extract_string(spec, '$.drop[*]'), []) AS dropped
    FROM feature_specs
    WHERE json_type(spec) = 'OBJECT'
), cells AS (
    FROM (SELECT acct AS owner, label AS outcome, COLUMNS(*)::VARCHAR FROM (${account_features}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (owner, outcome))))
), slots AS (
    SELECT *, unnest(listed) AS feature, generate_subscripts(listed, 1)::INT AS slot
    FROM specs
    WHERE list_has_all((SELECT list(DISTINCT feature) FROM cells), listed)
        AND NOT list_has_any(listed, dropped)
        AND NOT list_has_any(numbers, ['acct', 'channel_type_mode'])
)
SELECT file_name, owner AS acct, slot, feature,
    CASE WHEN slot <= len(numbers) THEN try_cast(value AS DOUBLE) END AS numeric_value,
    CASE WHEN slot > len(numbers) THEN value END AS category,
    CASE WHEN json_extract_string(spec, '$.label') = 'label' AND NOT list_contains(dropped, 'label')
        THEN outcome END AS label
FROM slots JOIN cells USING (feature)
