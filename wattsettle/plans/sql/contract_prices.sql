SELECT c.contract_no, lower(rtrim(p.node, ' ')) AS node_key, p.*
FROM prices p
JOIN contracts c ON c.client_code = p.client_code
    AND lower(rtrim(c.alias_metered, ' ')) = lower(rtrim(p.generator_text, ' '))
    AND lower(rtrim(c.block, ' ')) = lower(rtrim(p.source_block, ' '))
WHERE p.price_set = 'in_force'
