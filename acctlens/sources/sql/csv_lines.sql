-- The lines of the relation "files", each with its fields and its file's header.
-- Only a quote at the start of a field opens it, and a line that leaves one open has no fields.
-- Null tokens are null in "cells".
WITH split AS (
    SELECT file_name, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM files
), numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM split
), patterns AS (
    SELECT '"((?:[^"]|"")*)"' AS quoted, ',((?:' || quoted || ')?(?:[^,"][^,]*)?)' AS next_field
), parsed AS (
    SELECT numbered.*, CASE WHEN regexp_full_match(',' || line, '(?:' || next_field || ')+') THEN [
        CASE WHEN field NOT LIKE '"%' THEN field
            ELSE replace(regexp_extract(field, quoted, 1), '""', '"')
                || regexp_replace(field, quoted, '')
        END
        FOR field IN regexp_extract_all(',' || line, next_field, 1)
    ] END AS fields
    FROM numbered, patterns
)
SELECT *,
    first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header,
    [CASE WHEN field NOT IN ('', 'NA', 'NULL', 'NaN', 'nan') THEN field END FOR field IN fields]
        AS cells
FROM parsed
