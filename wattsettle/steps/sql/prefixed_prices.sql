-- uses: substation_prices
SELECT client_code, month, generator_text AS generator_key, source_block AS block_key, node_hv AS substation_key,
    decree AS v_decree, energy_price AS v_energy_price, power_price AS v_power_price
FROM substation_prices
WHERE price_set = 'in_force' AND COLUMNS(['month', 'generator_text', 'source_block', 'node_hv']) IS NOT NULL
