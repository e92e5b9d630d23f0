SELECT contract_no, client_code, folio, line_no, generator_text, source_block
FROM invoices JOIN contracts USING (client_code)
WHERE feed = 'current' AND lower(rtrim(source_block, ' ')) = lower(rtrim(block, ' '))
    AND (contains(lower(generator_text), lower(generator)) OR contains(lower(generator_text), lower(alias_invoice)))
