-- What the input audit says of account lists and rate sheets, apart from the reasons.
WITH uses AS (
    SELECT file_name, 'cohort' AS used_for, true AS usable FROM list_files
    UNION ALL
    SELECT file_name, unnest(['label', 'route', 'roster']), unnest([
        list_has_any(header, ['acct', 'account', 'acct_id', 'id', 'from_acct', 'to_acct']),
        true,
        list_contains(header, 'acct')])
    FROM (WITH files AS (FROM list_files) FROM (${csv_lines}))
    WHERE line_no = 1 AND NOT regexp_matches(file_name, '(?i)\.(txt|list)$')
    UNION ALL
    SELECT file_name, 'rates', file_name IN (SELECT file_name FROM (${read_rate_sheets}))
    FROM rate_sheets
), found AS (
    SELECT file_name, 'cohort' AS used_for FROM (${read_account_lists})
    UNION ALL SELECT file_name, used_for FROM (${read_alert_files})
    UNION ALL SELECT file_name, 'roster' FROM (${read_roster_files})
    UNION ALL SELECT file_name, 'rates' FROM (${read_rate_sheets})
)
SELECT file_name, used_for,
    CASE WHEN usable IS NOT TRUE THEN 'error'
        WHEN count(found.used_for) = 0 THEN 'empty' ELSE 'ok' END AS status,
    CASE WHEN usable THEN count(found.used_for) END AS entries
FROM uses LEFT JOIN found USING (file_name, used_for)
GROUP BY file_name, used_for, usable
