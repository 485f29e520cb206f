SELECT file_name, line_no,
    cells[list_position(header, 'from_acct')] AS from_acct,
    cells[list_position(header, 'from_acct_type')] AS from_acct_type,
    cells[list_position(header, 'to_acct')] AS to_acct,
    cells[list_position(header, 'to_acct_type')] AS to_acct_type,
    cells[list_position(header, 'is_self_txn')] AS is_self_txn,
    try_cast(cells[list_position(header, 'txn_amt')] AS DOUBLE) AS txn_amt,
    try_cast(regexp_extract(cells[list_position(header, 'txn_date')], '^\d{1,9}$') AS INT)
        AS txn_date,
    cells[list_position(header, 'txn_time')] AS txn_time,
    cells[list_position(header, 'currency_type')] AS currency_type,
    cells[list_position(header, 'channel_type')] AS channel_type
FROM (${judged_upload_lines})
WHERE verdict = 'accepted'
