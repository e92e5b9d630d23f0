SELECT * REPLACE (
    lower(rtrim(generator_text, ' ')) AS generator_text,
    lower(rtrim(source_block, ' ')) AS source_block,
    lower(rtrim(node_hv, ' ')) AS node_hv
)
FROM prices
WHERE contains(node, '220')
