-- uses: calendar_months, interest_terms, issued_invoices_legacy, estimated_billing
-- uses: definitive_billing_v1, definitive_billing_v2
SELECT contract_no, group_id, month,
    CASE WHEN i.amount IS NOT NULL THEN 'FACT_EMITIDA' WHEN e.amount IS NOT NULL THEN 'FACT_EST_EFACT'
        ELSE 'SIN_DATA' END AS billed_source,
    coalesce(i.amount, e.amount, 0)::DECIMAL(24,4) AS billed,
    coalesce(d.amount, 0)::DECIMAL(24,4) AS definitive,
    (definitive - billed)::DECIMAL(24,4) AS difference,
    coalesce(round(difference * factor, 4), 0)::DECIMAL(24,4) AS interest,
    (difference + interest)::DECIMAL(24,4) AS total
FROM calendar_months
JOIN interest_terms USING (month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0)) AS amount
    FROM issued_invoices_legacy GROUP BY ALL
) i USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_total, 0) + coalesce(power_total, 0)) AS amount
    FROM estimated_billing GROUP BY ALL
) e USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_total_adj, 0) + coalesce(power_total_adj, 0)) AS amount
    FROM (FROM definitive_billing_v1 UNION ALL FROM definitive_billing_v2) GROUP BY ALL
) d USING (contract_no, group_id, month)
