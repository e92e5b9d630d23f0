-- uses: slices
SELECT s.contract_no, s.group_name, s.period_start, s.period_end, i.*
FROM invoices i
JOIN slices s ON s.client_code = i.client_code AND s.group_id = i.group_id
    AND lower(rtrim(s.block, ' ')) = lower(rtrim(i.source_block, ' '))
WHERE i.feed = 'current'
    AND (contains(lower(i.generator_text), lower(s.generator))
        OR contains(lower(i.generator_text), lower(s.alias_invoice)))
