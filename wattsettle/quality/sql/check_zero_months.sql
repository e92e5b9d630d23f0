-- uses: monthly_resettlement
SELECT contract_no, group_id, count(*) AS zero_months, count(*) FILTER (billed <> 0) AS billed_zero_months,
    sum(billed)::DECIMAL(24,4) AS billed_at_risk, min(month) AS first_month, max(month) AS last_month
FROM monthly_resettlement
WHERE definitive = 0
GROUP BY ALL
