-- uses: slice_catalog, contract_statement, group_summary
-- All columns but sheet_name, which is free where the label cannot serve.
SELECT client_code, group_id, (rank() OVER (PARTITION BY client_code, group_id ORDER BY contract_no))::INT AS sheet_no,
    group_file_name AS file_name, label, count(month) AS data_rows, coalesce(sum(total), 0)::DECIMAL(24,4) AS total
FROM slice_catalog LEFT JOIN contract_statement USING (contract_no, group_id)
GROUP BY client_code, group_id, contract_no, group_file_name, label
UNION ALL
SELECT client_code, group_id, 0, group_file_name, 'Resumen', count(month), max(row_total) FILTER (month IS NULL)
FROM group_summary
JOIN (SELECT DISTINCT client_code, group_id, group_file_name FROM slice_catalog) USING (client_code, group_id)
GROUP BY client_code, group_id, group_file_name
