-- uses: slices
SELECT s.contract_no, s.group_id, m.*
FROM metered m
JOIN slices s ON s.client_code = m.client_code
    AND lower(rtrim(s.block, ' ')) = lower(rtrim(m.source_block, ' '))
    AND lower(rtrim(s.group_name, ' ')) = lower(rtrim(m.distributor_name, ' '))
WHERE contains(lower(m.generator_text), lower(s.generator)) OR contains(lower(m.generator_text), lower(s.alias_metered))
