-- uses: slices, interest_terms, repaired_metered, repaired_prices
WITH readings AS (SELECT false AS repaired, * FROM metered UNION ALL SELECT true, * FROM repaired_metered),
quotes AS (
    SELECT repaired, client_code, month, price_set, energy_price, power_price,
        lower(rtrim(generator_text, ' ')) AS generator_key, lower(rtrim(source_block, ' ')) AS block_key,
        lower(rtrim(node_hv, ' ')) AS substation_key
    FROM (SELECT false AS repaired, * FROM prices UNION ALL SELECT true, * FROM repaired_prices)
    WHERE contains(node, '220')
),
assigned AS (
    SELECT contract_no, group_id, m.*, lower(rtrim(generator_text, ' ')) AS generator_key,
        lower(rtrim(source_block, ' ')) AS block_key, lower(rtrim(node_hv, ' ')) AS substation_key
    FROM readings m JOIN slices s ON s.client_code = m.client_code
        AND lower(rtrim(block, ' ')) = lower(rtrim(source_block, ' '))
        AND lower(rtrim(group_name, ' ')) = lower(rtrim(distributor_name, ' '))
    WHERE contains(lower(generator_text), lower(generator)) OR contains(lower(generator_text), lower(alias_metered))
),
months AS (
    SELECT repaired, contract_no, group_id, month, count(*) AS lines,
        coalesce(sum(round(allocated::DECIMAL(38,4) * if(measure = 'energy', r.energy_price, r.power_price), 4)), 0)
        - coalesce(sum(round(allocated::DECIMAL(38,4) * if(measure = 'energy', v.energy_price, v.power_price), 4)), 0)
        AS difference
    FROM assigned
    LEFT JOIN (FROM quotes WHERE price_set = 'in_force') v
        USING (repaired, client_code, month, generator_key, block_key, substation_key)
    LEFT JOIN (FROM quotes WHERE price_set = 'resettled') r
        USING (repaired, client_code, month, generator_key, block_key, substation_key)
    GROUP BY ALL
),
settled AS (
    SELECT months.*, if(t.month IS NULL, 0, difference + coalesce(round(difference * factor, 4), 0)) AS total
    FROM months LEFT JOIN interest_terms t ON t.month = months.month
)
SELECT contract_no, group_id,
    coalesce(sum(lines) FILTER (NOT repaired), 0)::BIGINT AS lines_before,
    coalesce(sum(lines) FILTER (repaired), 0)::BIGINT AS lines_after,
    coalesce(sum(total) FILTER (NOT repaired), 0)::DECIMAL(24,4) AS total_before,
    coalesce(sum(total) FILTER (repaired), 0)::DECIMAL(24,4) AS total_after,
    (total_after - total_before)::DECIMAL(24,4) AS change
FROM slices LEFT JOIN settled USING (contract_no, group_id)
GROUP BY contract_no, group_id
