-- uses: contract_statement
SELECT contract_no, group_id, month, difference, daily_rate, interest_days, interest_factor, interest, total
FROM contract_statement LEFT JOIN month_terms USING (month)
