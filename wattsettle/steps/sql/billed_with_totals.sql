-- uses: slices, billed_by_month
SELECT *, false AS is_total FROM billed_by_month
UNION ALL
SELECT contract_no, group_id, NULL, coalesce(sum(total), 0)::DECIMAL(24,4), true
FROM slices LEFT JOIN billed_by_month USING (contract_no, group_id)
GROUP BY contract_no, group_id
