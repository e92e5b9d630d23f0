-- uses: slice_invoices, concept_classes
SELECT DISTINCT contract_no, group_id, group_name, period, month, contract_name, concept, concept_class, memo,
    loaded_at, document_type, folio, line_no, seller, buyer, buyer_name, source_block, generator_text,
    source_tender, node,
    if(concept_class = 'Energía', quantity, NULL) AS energy,
    if(concept_class = 'Energía', amount, NULL) AS energy_amount,
    if(concept_class = 'Potencia', quantity, NULL) AS power,
    if(concept_class = 'Potencia', amount, NULL) AS power_amount,
    unit_price
FROM slice_invoices JOIN concept_classes ON label = lower(rtrim(concept, ' '))
WHERE folio IS NOT NULL AND month BETWEEN period_start AND period_end
