-- Every line of the transfer uploads, with its file's status and, for data lines, a verdict.
WITH files AS (FROM transfer_files), lines AS (
    SELECT *, CASE
        WHEN body = '' THEN 'empty'
        WHEN list_has_all(header, [
            'from_acct', 'from_acct_type', 'to_acct', 'to_acct_type', 'is_self_txn',
            'txn_amt', 'txn_date', 'txn_time', 'currency_type', 'channel_type'
        ]) THEN 'ok'
        ELSE 'missing_columns' END AS status
    FROM (${csv_lines}) JOIN files USING (file_name)
)
SELECT * EXCLUDE (body), CASE
    WHEN status != 'ok' OR line_no = 1 OR line = '' THEN NULL
    WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_width'
    WHEN NOT regexp_full_match(
        cells[list_position(header, 'txn_amt')], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    ) THEN 'bad_amount'
    ELSE 'accepted' END AS verdict
FROM lines
