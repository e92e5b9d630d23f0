-- uses: slices, contract_statement
SELECT client_code, group_id, group_name, payment_date, min(month) AS first_month, max(month) AS last_month,
    sum(COLUMNS(['difference', 'interest', 'total']))::DECIMAL(24,4)
FROM contract_statement JOIN slices USING (contract_no, group_id)
WHERE total <> 0
GROUP BY ALL
