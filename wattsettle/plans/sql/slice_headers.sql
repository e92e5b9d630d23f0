-- uses: slice_labels
SELECT s.contract_no, s.group_id, s.group_name, h.*
FROM billing_headers h
JOIN slice_labels s ON s.kind = 'tag_v1'
    AND s.label = lower(rtrim(h.distributor_code || '|' || h.distributor_name || '|' || h.generator_text || '|'
        || h.supplier_name || '|' || h.contract_code || '|' || h.contract_text, ' '))
WHERE contains(lower(h.contract_text), lower(s.block))
    AND (contains(lower(h.generator_text), lower(s.generator))
        OR contains(lower(h.generator_text), lower(s.alias_definitive)))
