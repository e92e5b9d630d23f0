-- uses: contract_prices
SELECT contract_no, month, node_key, energy_price, power_price
FROM contract_prices
GROUP BY contract_no, month, node_key, energy_price, power_price, energy_node_factor, power_node_factor
