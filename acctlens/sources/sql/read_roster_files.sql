SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS entry_no,
    acct
FROM (SELECT *, cells[list_position(header, 'acct')] AS acct FROM (${csv_list_lines}))
WHERE acct IS NOT NULL
