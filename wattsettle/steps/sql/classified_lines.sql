-- uses: concept_classes
SELECT client_code, folio, line_no, concept_class,
    if(concept_class = 'Energía', quantity, NULL) AS energy,
    if(concept_class = 'Energía', amount, NULL) AS energy_amount,
    if(concept_class = 'Potencia', quantity, NULL) AS power,
    if(concept_class = 'Potencia', amount, NULL) AS power_amount
FROM invoices JOIN concept_classes ON label = lower(rtrim(concept, ' '))
