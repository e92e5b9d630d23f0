SELECT *,
    CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
        WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS verdict
FROM (
    SELECT file_name, row_no,
        if(regexp_full_match(month_text, '[0-9]{8}') AND month_text[:4] BETWEEN '1678' AND '2261',
            try_strptime(month_text, '%Y%m%d')::DATE, NULL) AS start_date,
        if(regexp_full_match(until_text, '[0-9]{8}') AND until_text[:4] BETWEEN '1678' AND '2261',
            try_strptime(until_text, '%Y%m%d')::DATE, NULL) AS end_date
    FROM billing_uploads
)
