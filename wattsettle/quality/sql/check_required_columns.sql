SELECT 'invoices' AS table_name, column_name, true AS present, row_count, row_count - filled AS null_rows,
    row_count > 0 AS table_passed
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM invoices)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
