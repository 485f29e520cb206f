WITH plain AS (
    SELECT file_name, unnest(string_split(body, chr(10))) AS line
    FROM list_files
    WHERE lower(file_name) LIKE '%.txt' OR lower(file_name) LIKE '%.list'
), ids AS (
    SELECT file_name, regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS acct
    FROM plain
    UNION
    SELECT file_name, cells[coalesce(list_position(header, 'acct'), 1)] FROM (${csv_list_lines})
)
FROM ids WHERE acct != ''
