-- The canonical form of each "raw" id in the relation "spellings". DuckDB has no NFKC, so this
-- narrows full-width ASCII and composes the rest, which covers the usual misspellings.
WITH stripped AS (
    SELECT raw, regexp_replace(regexp_replace(
        nfc_normalize(translate(
            raw,
            array_to_string([chr((point + 65248)::INT) FOR point IN range(33, 127)], ''),
            array_to_string([chr(point::INT) FOR point IN range(33, 127)], '')
        )),
        '[\x{200B}-\x{200D}\x{FEFF}]', '', 'g'),
        '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g') AS id
    FROM (SELECT DISTINCT raw FROM spellings WHERE raw IS NOT NULL)
)
-- DuckDB lowers letter by letter. Unicode also has rules for a dotted capital I and a final sigma.
SELECT raw,
    lower(regexp_replace(replace(id, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS clean
FROM stripped
