-- uses: slices, contract_statement, metered_resettlement
SELECT contract_no, group_id,
    coalesce(sum(from_billing), 0)::DECIMAL(24,4) AS definitive_total,
    coalesce(sum(from_metering), 0)::DECIMAL(24,4) AS metered_total,
    coalesce(sum(month_gap), 0)::DECIMAL(24,4) AS gap,
    first(month ORDER BY abs(month_gap) DESC, month) FILTER (month_gap <> 0) AS worst_month,
    (first(month_gap ORDER BY abs(month_gap) DESC, month) FILTER (month_gap <> 0))::DECIMAL(24,4) AS worst_gap
FROM slices
LEFT JOIN (
    SELECT contract_no, group_id, month, s.total AS from_billing, coalesce(m.total, 0) AS from_metering,
        from_billing - from_metering AS month_gap
    FROM contract_statement s LEFT JOIN metered_resettlement m USING (contract_no, group_id, month)
) USING (contract_no, group_id)
GROUP BY ALL
