-- uses: slices, billed_with_totals
SELECT s.client_code, s.group_id, m.month, list(coalesce(b.total, 0) ORDER BY s.contract_no) AS totals
FROM slices s
JOIN (SELECT DISTINCT client_code, month FROM billed_with_totals JOIN contracts USING (contract_no)) m
    USING (client_code)
LEFT JOIN billed_with_totals b ON b.contract_no = s.contract_no AND b.group_id = s.group_id
    AND b.month IS NOT DISTINCT FROM m.month
GROUP BY ALL
