-- uses: issued_invoices, contract_prices
SELECT *, try_cast(round(quantity * (unit_price::DECIMAL(38,6) - expected_price), 4) AS DECIMAL(24,4)) AS overbilled
FROM (
    SELECT contract_no, group_id, folio, line_no, month, loaded_at, concept_class, node,
        coalesce(energy, power) AS quantity, unit_price, (
            SELECT if(i.concept_class = 'Potencia', p.power_price, p.energy_price) AS price
            FROM contract_prices p
            WHERE p.contract_no = i.contract_no AND p.month = i.month AND p.node_key = lower(rtrim(i.node, ' '))
            ORDER BY abs(price - i.unit_price) NULLS LAST, price
            LIMIT 1
        ) AS expected_price
    FROM issued_invoices i
)
WHERE 100 * abs(unit_price::DECIMAL(38,6) - expected_price) > abs(expected_price)
