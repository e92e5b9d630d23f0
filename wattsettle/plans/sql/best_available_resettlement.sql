-- uses: window_months, issued_invoices, estimated_billing, definitive_billing, metered_valued
SELECT contract_no, group_id, month,
    CASE WHEN i.amount IS NOT NULL THEN 'FACT_EMITIDA' WHEN e.amount IS NOT NULL THEN 'FACT_EST_EFACT'
        WHEN m.in_force IS NOT NULL THEN 'FACT_EST_CEN' ELSE 'SIN_DATA' END AS billed_source,
    coalesce(i.amount, e.amount, m.in_force, 0)::DECIMAL(24,4) AS billed,
    CASE WHEN d.amount IS NOT NULL THEN 'EFACT_CNE' WHEN m.resettled IS NOT NULL THEN 'EFACT_EST_CEN'
        ELSE 'SIN_DATA' END AS definitive_source,
    coalesce(d.amount, m.resettled, 0)::DECIMAL(24,4) AS definitive,
    (definitive - billed)::DECIMAL(24,4) AS difference
FROM window_months
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_amount, 0) + coalesce(power_amount, 0)) AS amount
    FROM issued_invoices GROUP BY ALL
) i USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_total, 0) + coalesce(power_total, 0)) AS amount
    FROM estimated_billing GROUP BY ALL
) e USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(energy_total_adj, 0) + coalesce(power_total_adj, 0)) AS amount
    FROM definitive_billing GROUP BY ALL
) d USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(coalesce(v_total, 0)) AS in_force, sum(coalesce(r_total, 0)) AS resettled
    FROM metered_valued GROUP BY ALL
) m USING (contract_no, group_id, month)
