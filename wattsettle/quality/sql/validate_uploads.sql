-- uses: check_date_range, check_numeric, judged_entries
SELECT file_name, row_no, failures = '' AS accepted, failures AS failed,
    coalesce(good, 0)::INT AS good_entries, coalesce(bad, 0)::INT AS bad_entries
FROM (
    SELECT file_name, row_no, concat_ws(',',
        if(dates.verdict = 'ok', NULL, 'dates'),
        if(len([name FOR name IN [distributor_code, generator_text, contract_code, point]
            IF regexp_matches(name, '[^\t-\r\x{85}\p{Z}]')]) = 4, NULL, 'names'),
        if(kwh.verdict = 'ok', NULL, 'kwh'),
        if(kw.verdict = 'ok', NULL, 'kw')) AS failures
    FROM billing_uploads
    JOIN check_date_range dates USING (file_name, row_no)
    JOIN (FROM check_numeric WHERE field = 'kwh_text') kwh USING (file_name, row_no)
    JOIN (FROM check_numeric WHERE field = 'kw_text') kw USING (file_name, row_no)
)
LEFT JOIN (
    SELECT file_name, row_no, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad
    FROM judged_entries GROUP BY file_name, row_no
) USING (file_name, row_no)
