-- uses: window_months, issued_invoices, definitive_billing, definitive_withdrawals_lv
-- uses: metered_energy_valued, metered_energy_lv
SELECT contract_no, group_id, month, coalesce(sum(COLUMNS('.*_kwh')), 0)::DECIMAL(24,4)
FROM window_months
LEFT JOIN (
    SELECT contract_no, group_id, month, energy AS invoiced_kwh FROM issued_invoices
    UNION ALL BY NAME SELECT contract_no, group_id, month, energy AS definitive_hv_kwh FROM definitive_billing
    UNION ALL BY NAME SELECT contract_no, group_id, month, withdrawn_kwh AS definitive_lv_kwh
        FROM definitive_withdrawals_lv
    UNION ALL BY NAME SELECT contract_no, group_id, month, allocated AS metered_hv_kwh FROM metered_energy_valued
    UNION ALL BY NAME SELECT contract_no, group_id, month, consumption_kwh AS metered_lv_kwh FROM metered_energy_lv
) USING (contract_no, group_id, month)
GROUP BY contract_no, group_id, month
