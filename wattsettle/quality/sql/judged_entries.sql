-- uses: upload_entries, check_numeric
SELECT file_name, row_no, entry_no, entry,
    bool_and(verdict = 'ok' AND coalesce(regexp_matches(entry.node, '[^\t-\r\x{85}\p{Z}]'), false)) AS good
FROM upload_entries JOIN check_numeric USING (file_name, row_no, entry_no)
GROUP BY ALL
