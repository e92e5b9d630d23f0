-- uses: slice_billing_v2, month_factors
SELECT DISTINCT contract_no, group_id, group_name, NULL::BIGINT AS header_id, month,
    strftime(month, '%d-%m-%Y') AS month_text, year(month)::INT AS year, month(month)::INT AS month_no,
    point AS code, distributor_code, distributor_name, generator_text, generator_text AS supplier_name,
    contract_code, point, NULL::VARCHAR AS contract_text, withdrawn_kwh, withdrawn_kw, zone,
    TIMESTAMP '2026-01-01' AS created_at, NULL::BIGINT AS node_id, node, energy, power,
    try_cast(round(per_kwh, 6) AS DECIMAL(18,6)) AS energy_price,
    try_cast(round(per_kwh * fe, 6) AS DECIMAL(18,6)) AS energy_price_adj,
    energy_total, try_cast(round(energy_total * fe, 4) AS DECIMAL(20,4)) AS energy_total_adj,
    try_cast(round(per_kw, 6) AS DECIMAL(18,6)) AS power_price,
    try_cast(round(per_kw * fp, 6) AS DECIMAL(18,6)) AS power_price_adj,
    power_total, try_cast(round(power_total * fp, 4) AS DECIMAL(20,4)) AS power_total_adj
FROM (
    SELECT *, energy_usd_mwh::DECIMAL(38,6) * fx * 0.001 AS per_kwh, power_usd_kw::DECIMAL(38,6) * fx AS per_kw
    FROM slice_billing_v2
)
LEFT JOIN month_factors USING (month)
