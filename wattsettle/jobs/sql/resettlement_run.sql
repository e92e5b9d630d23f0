-- uses: slice_withdrawals, slice_statement_totals
-- All columns but created_at, which is the time of the run.
SELECT contract_no, group_id, client_code, tender, generator, block, group_name,
    total AS definitive_resettlement, 0::DECIMAL(24,4) AS metered_resettlement,
    invoiced_kwh, definitive_hv_kwh, definitive_lv_kwh,
    0::DECIMAL(24,4) AS metered_hv_kwh, 0::DECIMAL(24,4) AS metered_lv_kwh, period_start, period_end
FROM slice_withdrawals JOIN slice_statement_totals USING (contract_no, group_id)
