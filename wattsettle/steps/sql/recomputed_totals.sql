SELECT node_id, energy_total, power_total,
    try_cast(round(energy::DECIMAL(38,4) * energy_price, 4) AS DECIMAL(20,4)) AS energy_amount,
    try_cast(round(power::DECIMAL(38,4) * power_price, 4) AS DECIMAL(20,4)) AS power_amount
FROM billing_nodes
