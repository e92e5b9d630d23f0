-- uses: check_date_range
SELECT file_name, row_no, month_text, start_date AS month
FROM billing_uploads JOIN check_date_range USING (file_name, row_no)
