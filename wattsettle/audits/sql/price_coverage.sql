-- uses: substation_prices
SELECT client_code, month, generator_text, source_block, node_hv,
    count(*) FILTER (price_set = 'in_force') AS in_force_rows,
        count(*) FILTER (price_set = 'resettled') AS resettled_rows,
    metered_rows, kwh, kw
FROM (
    SELECT client_code, month, lower(rtrim(generator_text, ' ')) AS generator_text,
        lower(rtrim(source_block, ' ')) AS source_block, lower(rtrim(node_hv, ' ')) AS node_hv,
            count(*) AS metered_rows,
        coalesce(sum(allocated) FILTER (measure = 'energy'), 0)::DECIMAL(24,4) AS kwh,
        coalesce(sum(allocated) FILTER (measure = 'power'), 0)::DECIMAL(24,4) AS kw
    FROM metered
    GROUP BY 1, 2, 3, 4, 5
)
LEFT JOIN substation_prices USING (client_code, month, generator_text, source_block, node_hv)
GROUP BY ALL
HAVING in_force_rows <> 1 OR resettled_rows <> 1
