-- uses: issued_invoices
SELECT * FROM issued_invoices WHERE concept_class = 'Energía'
