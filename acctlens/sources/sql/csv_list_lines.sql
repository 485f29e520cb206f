-- The data lines of the account lists that are not plain text.
WITH files AS (
    FROM list_files WHERE lower(file_name) NOT LIKE '%.txt' AND lower(file_name) NOT LIKE '%.list'
)
FROM (${csv_lines}) WHERE line_no > 1 AND header IS NOT NULL
