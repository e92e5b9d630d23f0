-- uses: definitive_billing_v1, contract_prices
SELECT b.* REPLACE (
    p.energy_price AS energy_price, p.energy_price AS energy_price_adj,
    p.power_price AS power_price, p.power_price AS power_price_adj,
    try_cast(round(b.energy::DECIMAL(38,4) * p.energy_price, 4) AS DECIMAL(20,4)) AS energy_total,
    try_cast(round(b.energy::DECIMAL(38,4) * p.energy_price, 4) AS DECIMAL(20,4)) AS energy_total_adj,
    try_cast(round(b.power::DECIMAL(38,4) * p.power_price, 4) AS DECIMAL(20,4)) AS power_total,
    try_cast(round(b.power::DECIMAL(38,4) * p.power_price, 4) AS DECIMAL(20,4)) AS power_total_adj
)
FROM definitive_billing_v1 b
LEFT JOIN (
    SELECT DISTINCT contract_no, month, node_key, energy_price, power_price, energy_node_factor, power_node_factor
    FROM contract_prices
) p ON p.contract_no = b.contract_no AND p.month = b.month AND p.node_key = lower(rtrim(b.node, ' '))
