SELECT month, energy_usd, fx, energy,
    try_cast(CASE WHEN energy > 0
        THEN (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(38,0) * 0.000001
        ELSE 0 END AS DECIMAL(18,6)) AS energy_price
FROM (
    SELECT *, (energy_usd::DECIMAL(38,4) * fx * 10000000000)::HUGEINT AS dividend,
        (energy::DECIMAL(38,4) * 10000)::HUGEINT AS divisor
    FROM billing_v3
)
