FROM (SELECT DISTINCT * FROM main.prices)
QUALIFY contains(node, '220') IS NOT TRUE
    OR month IS NULL OR generator_text IS NULL OR source_block IS NULL OR node_hv IS NULL
    OR row_number() OVER (
        PARTITION BY contains(node, '220'), client_code, price_set, month,
            lower(rtrim(generator_text, ' ')), lower(rtrim(source_block, ' ')), lower(rtrim(node_hv, ' '))
        ORDER BY energy_price NULLS LAST, power_price NULLS LAST
    ) = 1
