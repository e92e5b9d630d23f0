-- uses: slice_labels
SELECT s.contract_no, s.group_id, s.group_name, b.*
FROM billing_v2 b
JOIN slice_labels s ON s.kind = 'tag_v2'
    AND s.label = lower(rtrim(b.distributor_code || '|' || b.distributor_name || '|' || b.generator_text || '|'
        || b.contract_code, ' '))
WHERE lower(rtrim(b.price_version, ' ')) = 'itd'
    AND contains(lower(b.contract_code), lower(s.block))
    AND (contains(lower(b.generator_text), lower(s.generator))
        OR contains(lower(b.generator_text), lower(s.alias_definitive)))
