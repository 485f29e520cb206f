WITH lines AS (
    SELECT *,
        [name FOR name IN ['acct', 'account', 'acct_id', 'id', 'from_acct', 'to_acct']
            IF list_contains(header, name)][1] AS label_key,
        CASE WHEN list_contains(header, 'acct') THEN 'acct' ELSE header[1] END AS route_key
    FROM (${csv_list_lines})
), spellings AS (SELECT unnest(cells) AS raw FROM lines), ids AS (
    SELECT file_name, 'label' AS used_for, cells[list_position(header, label_key)] AS acct,
        label_key AS key_column
    FROM lines
    UNION
    SELECT file_name, 'route', clean, route_key
    FROM lines JOIN (${cleaned_spellings}) ON raw = cells[list_position(header, route_key)]
)
FROM ids WHERE acct != ''
