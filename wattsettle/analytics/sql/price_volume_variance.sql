-- uses: monthly_resettlement
-- Quotients are taken between whole numbers, because dividing decimals would give a double.
SELECT contract_no, group_id, month,
    if(billed_kwh > 0, (sign(e) * ((2 * abs(e) + kwh) // (2 * kwh)))::DECIMAL(24,4),
        definitive_energy - billed_energy)::DECIMAL(24,4) AS energy_volume_effect,
    (definitive_energy - billed_energy - energy_volume_effect)::DECIMAL(24,4) AS energy_price_effect,
    if(billed_kw > 0, (sign(p) * ((2 * abs(p) + kw) // (2 * kw)))::DECIMAL(24,4),
        definitive_power - billed_power)::DECIMAL(24,4) AS power_volume_effect,
    (definitive_power - billed_power - power_volume_effect)::DECIMAL(24,4) AS power_price_effect,
    difference
FROM (
    SELECT *,
        ((definitive_kwh - billed_kwh) * 10000)::HUGEINT * (billed_energy * 10000)::HUGEINT AS e,
        ((definitive_kw - billed_kw) * 10000)::HUGEINT * (billed_power * 10000)::HUGEINT AS p,
        (billed_kwh * 100000000)::HUGEINT AS kwh, (billed_kw * 100000000)::HUGEINT AS kw
    FROM monthly_resettlement
)
