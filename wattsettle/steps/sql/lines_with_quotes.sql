-- uses: estimated_billing
SELECT contract_no, group_id, month, node_id, node, energy_price, power_price FROM estimated_billing
