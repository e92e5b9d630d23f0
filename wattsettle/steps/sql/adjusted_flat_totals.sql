-- uses: month_factors
SELECT month, point, energy_total, power_total,
    try_cast(round(energy_total * fe, 4) AS DECIMAL(20,4)) AS energy_total_adj,
    try_cast(round(power_total * fp, 4) AS DECIMAL(20,4)) AS power_total_adj
FROM billing_v2 LEFT JOIN month_factors USING (month)
