SELECT client_code, price_set, month, node_hv, node, energy_price, power_price
FROM prices
WHERE contains(node, '220') AND COLUMNS(['month', 'generator_text', 'source_block', 'node_hv']) IS NOT NULL
