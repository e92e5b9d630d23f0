-- uses: slice_billing_v3, month_factors
-- The quotient is taken between whole numbers, because dividing decimals would give a double.
SELECT DISTINCT contract_no, group_id, group_name, -1::BIGINT AS header_id, month,
    strftime(month, '%d-%m-%Y') AS month_text, year(month)::INT AS year, month(month)::INT AS month_no,
    point AS code, distributor_name AS distributor_code, distributor_name, generator_text,
    generator_text AS supplier_name, contract_code, point, '-1' AS contract_text, withdrawn_kwh, withdrawn_kw,
    zone_id::VARCHAR AS zone, TIMESTAMP '2026-01-01' AS created_at, node_id,
    (SELECT min(label) FROM lookups l WHERE l.kind = 'node' AND l.node_id = b.node_id) AS node, energy, power,
    try_cast(CASE WHEN energy > 0
        THEN (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(38,0) * 0.000001
        ELSE 0 END AS DECIMAL(18,6)) AS energy_price,
    try_cast(round(energy_pesos * 0.001 * fe, 6) AS DECIMAL(18,6)) AS energy_price_adj,
    energy_total, try_cast(round(energy_total * fe, 4) AS DECIMAL(20,4)) AS energy_total_adj,
    try_cast(round(power_pesos, 6) AS DECIMAL(18,6)) AS power_price,
    try_cast(round(power_pesos * fp, 6) AS DECIMAL(18,6)) AS power_price_adj,
    power_total, try_cast(round(power_total * fp, 4) AS DECIMAL(20,4)) AS power_total_adj
FROM (
    SELECT *, energy_usd::DECIMAL(38,4) * fx AS energy_pesos, power_usd::DECIMAL(38,4) * fx AS power_pesos,
        (energy_pesos * 10000000000)::HUGEINT AS dividend, (energy::DECIMAL(38,4) * 10000)::HUGEINT AS divisor
    FROM slice_billing_v3
) b
LEFT JOIN month_factors USING (month)
