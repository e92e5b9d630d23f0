-- uses: slice_catalog, contract_statement, withdrawal_reconciliation, issued_invoices, definitive_billing
-- uses: definitive_withdrawals_lv
WITH sheets AS (
    SELECT contract_no, group_id, file_name, unnest(
        ['ReliquidacionEFACT', 'ResumenRetiros', 'FACT_EMITIDA', 'SIGGE_E', 'SIGGE_P', 'EFACT_CNE',
            'EfactCNE_BT']
    ) AS sheet
    FROM slice_catalog
),
sheet_rows AS (
    SELECT contract_no, group_id, 'ReliquidacionEFACT' AS sheet, total AS amount FROM contract_statement
    UNION ALL SELECT contract_no, group_id, 'ResumenRetiros', invoiced_kwh FROM withdrawal_reconciliation
    UNION ALL SELECT contract_no, group_id, 'FACT_EMITIDA', coalesce(energy_amount, 0) + coalesce(power_amount, 0)
        FROM issued_invoices
    UNION ALL SELECT contract_no, group_id, 'SIGGE_E', energy_amount FROM issued_invoices
        WHERE concept_class = 'Energía'
    UNION ALL SELECT contract_no, group_id, 'SIGGE_P', power_amount FROM issued_invoices
        WHERE concept_class = 'Potencia'
    UNION ALL SELECT contract_no, group_id, 'EFACT_CNE', coalesce(energy_total_adj, 0) + coalesce(power_total_adj, 0)
        FROM definitive_billing
    UNION ALL SELECT contract_no, group_id, 'EfactCNE_BT', withdrawn_kwh
        FROM definitive_withdrawals_lv JOIN contracts USING (contract_no) WHERE month BETWEEN period_start
            AND period_end
)
SELECT contract_no, group_id, sheet, file_name, count(r.sheet) AS data_rows,
    coalesce(sum(amount), 0)::DECIMAL(24,4) AS control_sum
FROM sheets LEFT JOIN sheet_rows r USING (contract_no, group_id, sheet)
GROUP BY ALL
