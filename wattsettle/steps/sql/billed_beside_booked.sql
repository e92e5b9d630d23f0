-- uses: billed_by_month, booked_ledger
SELECT contract_no, group_id, month, total AS billed, coalesce(sum(amount), 0)::DECIMAL(24,4) AS booked
FROM billed_by_month LEFT JOIN booked_ledger USING (contract_no, group_id, month)
GROUP BY ALL
