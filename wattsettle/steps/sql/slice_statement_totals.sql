-- uses: slices, contract_statement
SELECT contract_no, group_id, coalesce(sum(COLUMNS(['billed', 'definitive', 'interest', 'total'])), 0)::DECIMAL(24,4)
FROM slices LEFT JOIN contract_statement USING (contract_no, group_id)
GROUP BY contract_no, group_id
