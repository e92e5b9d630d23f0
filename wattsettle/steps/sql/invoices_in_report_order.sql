-- uses: issued_invoices
SELECT * FROM issued_invoices
ORDER BY contract_no, group_id, period NULLS FIRST, contract_name NULLS FIRST, node NULLS FIRST
