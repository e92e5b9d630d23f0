-- uses: issued_invoices, monthly_resettlement
SELECT contract_no, group_id, month, load_month, (row_number() OVER so_far)::INT AS revision, added,
    (sum(added) OVER so_far)::DECIMAL(24,4) AS billed_so_far,
    (definitive - sum(added) OVER so_far)::DECIMAL(24,4) AS difference_so_far
FROM (
    SELECT contract_no, group_id, month, date_trunc('month', loaded_at)::DATE AS load_month,
        sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0))::DECIMAL(24,4) AS added
    FROM issued_invoices GROUP BY ALL
)
JOIN monthly_resettlement USING (contract_no, group_id, month)
WINDOW so_far AS (PARTITION BY contract_no, group_id, month ORDER BY load_month NULLS FIRST)
