SELECT month, node, fx,
    try_cast(round(energy_usd_mwh::DECIMAL(38,6) * fx * 0.001, 6) AS DECIMAL(18,6)) AS energy_price,
    try_cast(round(power_usd_kw::DECIMAL(38,6) * fx, 6) AS DECIMAL(18,6)) AS power_price
FROM billing_v2
