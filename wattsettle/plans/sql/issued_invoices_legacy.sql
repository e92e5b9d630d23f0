-- uses: slice_labels, concept_classes
SELECT DISTINCT s.contract_no, s.group_id, s.group_name, period, m.month, contract_name, concept, c.concept_class,
    memo, loaded_at, document_type, folio, line_no, seller, buyer, distributor_key, source_block, generator_text,
    source_tender, node,
    if(c.concept_class = 'Energía', quantity, NULL) AS energy,
    if(c.concept_class = 'Energía', amount, NULL) AS energy_amount,
    if(c.concept_class = 'Potencia', quantity, NULL) AS power,
    if(c.concept_class = 'Potencia', amount, NULL) AS power_amount,
    unit_price
FROM invoices i
JOIN slice_labels s ON s.kind = 'contract_name' AND s.client_code = i.client_code
    AND s.label = lower(rtrim(i.contract_name, ' '))
    AND lower(rtrim(s.block, ' ')) = lower(rtrim(i.source_block, ' '))
JOIN concept_classes c ON c.label = lower(rtrim(i.concept, ' '))
LEFT JOIN lookups m ON m.kind = 'memo' AND m.client_code = i.client_code
    AND lower(rtrim(m.label, ' ')) = lower(rtrim(i.memo, ' '))
WHERE i.feed = 'legacy'
    AND (contains(lower(i.generator_text), lower(s.generator))
        OR contains(lower(i.generator_text), lower(s.alias_invoice)))
