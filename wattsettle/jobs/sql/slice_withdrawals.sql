-- uses: slices, withdrawal_reconciliation
SELECT contract_no, group_id, client_code, tender, generator, block, group_name,
    coalesce(sum(COLUMNS('.*_kwh')), 0)::DECIMAL(24,4), period_start, period_end
FROM slices LEFT JOIN withdrawal_reconciliation USING (contract_no, group_id)
GROUP BY ALL
