-- uses: slice_headers, month_factors
SELECT contract_no, group_id, group_name, header_id, month,
    strftime(month, '%d-%m-%Y') AS month_text, year(month)::INT AS year, month(month)::INT AS month_no,
    code, distributor_code, distributor_name, generator_text, supplier_name, contract_code, point, contract_text,
    withdrawn_kwh, withdrawn_kw, zone, created_at, node_id, node, energy, power,
    energy_price, try_cast(round(energy_price * fe, 6) AS DECIMAL(18,6)) AS energy_price_adj,
    energy_total, try_cast(round(energy_total * fe, 4) AS DECIMAL(20,4)) AS energy_total_adj,
    power_price, try_cast(round(power_price * fp, 6) AS DECIMAL(18,6)) AS power_price_adj,
    power_total, try_cast(round(power_total * fp, 4) AS DECIMAL(20,4)) AS power_total_adj
FROM slice_headers JOIN billing_nodes USING (header_id) LEFT JOIN month_factors USING (month)
