-- uses: definitive_withdrawals_lv, metered_energy_lv
SELECT contract_no, group_id, month, point,
    CASE WHEN definitive_kwh IS NOT NULL AND metered_kwh IS NULL THEN 'only_definitive'
        WHEN definitive_kwh IS NULL AND metered_kwh IS NOT NULL THEN 'only_metered'
        WHEN 100 * abs(definitive_kwh - metered_kwh) > abs(definitive_kwh) THEN 'differs' END AS finding,
    definitive_kwh, metered_kwh, (coalesce(definitive_kwh, 0) - coalesce(metered_kwh, 0))::DECIMAL(24,4) AS gap_kwh
FROM (
    SELECT contract_no, group_id, month, lower(rtrim(point, ' ')) AS point,
        sum(withdrawn_kwh)::DECIMAL(24,4) AS definitive_kwh
    FROM definitive_withdrawals_lv WHERE point IS NOT NULL GROUP BY 1, 2, 3, 4
)
FULL JOIN (
    SELECT contract_no, group_id, month, lower(rtrim(point, ' ')) AS point,
        sum(consumption_kwh)::DECIMAL(24,4) AS metered_kwh
    FROM metered_energy_lv WHERE point IS NOT NULL GROUP BY 1, 2, 3, 4
) USING (contract_no, group_id, month, point)
SEMI JOIN definitive_withdrawals_lv USING (contract_no, group_id, month)
WHERE finding IS NOT NULL
