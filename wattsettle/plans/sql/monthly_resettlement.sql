-- uses: window_months, issued_invoices, definitive_billing
SELECT contract_no, group_id, month,
    coalesce(i.kwh, 0)::DECIMAL(24,4) AS billed_kwh, coalesce(i.kw, 0)::DECIMAL(24,4) AS billed_kw,
    coalesce(i.energy, 0)::DECIMAL(24,4) AS billed_energy, coalesce(i.power, 0)::DECIMAL(24,4) AS billed_power,
    (billed_energy + billed_power)::DECIMAL(24,4) AS billed,
    coalesce(d.kwh, 0)::DECIMAL(24,4) AS definitive_kwh, coalesce(d.kw, 0)::DECIMAL(24,4) AS definitive_kw,
    coalesce(d.energy, 0)::DECIMAL(24,4) AS definitive_energy, coalesce(d.power, 0)::DECIMAL(24,4) AS definitive_power,
    (definitive_energy + definitive_power)::DECIMAL(24,4) AS definitive,
    (definitive - billed)::DECIMAL(24,4) AS difference
FROM window_months
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(energy) AS kwh, sum(power) AS kw,
        sum(energy_amount) AS energy, sum(power_amount) AS power
    FROM issued_invoices GROUP BY ALL
) i USING (contract_no, group_id, month)
LEFT JOIN (
    SELECT contract_no, group_id, month, sum(energy) AS kwh, sum(power) AS kw,
        sum(energy_total_adj) AS energy, sum(power_total_adj) AS power
    FROM definitive_billing GROUP BY ALL
) d USING (contract_no, group_id, month)
