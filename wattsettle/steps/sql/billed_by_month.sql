-- uses: monthly_resettlement
SELECT contract_no, group_id, month, billed AS total FROM monthly_resettlement
