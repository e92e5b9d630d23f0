SELECT file_name, field, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\p{Z}]*')) AS blank_rows,
    null_rows = 0 AND blank_rows = 0 AS passed
FROM billing_uploads
UNPIVOT INCLUDE NULLS (
    cell FOR field IN (distributor_code, distributor_name, generator_text, supplier_name, contract_code,
        contract_text, point)
)
GROUP BY file_name, field
