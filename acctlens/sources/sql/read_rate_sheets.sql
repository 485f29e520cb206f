WITH sheets AS (
    SELECT file_name, json_extract(try_cast(body AS JSON), '$.rates') AS rates
    FROM rate_sheets
    WHERE json_type(rates) = 'OBJECT'
), entries AS (
    SELECT file_name, entry.key AS currency, entry.value AS quote, entry.id AS place
    FROM sheets, json_each(rates) AS entry
    QUALIFY place = max(place) OVER (PARTITION BY file_name, currency)
), factors AS (
    SELECT file_name, currency, CASE json_extract_string(quote, '$.unit')
        WHEN 'per_1' THEN try_cast(json_extract(quote, '$.twd') AS DOUBLE)
        WHEN 'per_100' THEN try_cast(json_extract(quote, '$.twd') AS DOUBLE) / 100
        ELSE 1 END AS fx_factor
    FROM entries
    UNION ALL
    SELECT file_name, 'TWD', 1 FROM sheets WHERE NOT list_contains(json_keys(rates), 'TWD')
)
FROM factors
WHERE file_name NOT IN (
    SELECT file_name FROM entries
    WHERE (json_type(quote, '$.unit') = 'VARCHAR'
        AND json_type(quote, '$.twd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) IS NOT TRUE
)
