-- uses: substation_prices
SELECT line_no, month, spelled AS node_hv, allocated, v.energy_price AS v_energy_price, r.energy_price AS r_energy_price
FROM (
    SELECT line_no, client_code, month, allocated, node_hv AS spelled, lower(rtrim(node_hv, ' ')) AS node_hv,
        lower(rtrim(generator_text, ' ')) AS generator_text, lower(rtrim(source_block, ' ')) AS source_block
    FROM metered
)
LEFT JOIN (FROM substation_prices WHERE price_set = 'in_force') v
    USING (client_code, month, generator_text, source_block, node_hv)
LEFT JOIN (FROM substation_prices WHERE price_set = 'resettled') r
    USING (client_code, month, generator_text, source_block, node_hv)
