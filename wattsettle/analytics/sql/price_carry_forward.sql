-- uses: substation_prices
SELECT m.*, p.month AS price_month, p.energy_price,
    try_cast(round(kwh::DECIMAL(38,4) * p.energy_price, 4) AS DECIMAL(24,4)) AS amount
FROM (
    SELECT client_code, lower(rtrim(generator_text, ' ')) AS generator_text,
        lower(rtrim(source_block, ' ')) AS source_block,
        lower(rtrim(node_hv, ' ')) AS node_hv, month, coalesce(sum(allocated), 0)::DECIMAL(24,4) AS kwh
    FROM metered
    WHERE measure = 'energy' AND COLUMNS(['month', 'generator_text', 'source_block', 'node_hv']) IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
) m
LEFT JOIN substation_prices p ON p.price_set = 'resettled' AND p.energy_price IS NOT NULL AND p.month <= m.month
    AND p.client_code = m.client_code AND p.generator_text = m.generator_text AND p.source_block = m.source_block
    AND p.node_hv = m.node_hv
QUALIFY row_number() OVER (
    PARTITION BY m.client_code, m.generator_text, m.source_block, m.node_hv, m.month
    ORDER BY p.month DESC, p.energy_price) = 1
