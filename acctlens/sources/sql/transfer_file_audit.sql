SELECT file_name, status,
    count(*) FILTER (line_no > 1 AND line != '') AS data_lines,
    count(*) FILTER (verdict = 'bad_width') AS bad_width,
    count(*) FILTER (verdict = 'bad_amount') AS bad_amount,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM (${judged_upload_lines})
GROUP BY ALL
