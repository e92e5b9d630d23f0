-- uses: slices
SELECT s.contract_no, s.group_id, s.group_name, generator_text, month, source_block, contract_name AS customer_name,
    loaded_at::DATE AS posted_on, document_type AS folio_prefix, account, article, folio,
    sum(amount)::DECIMAL(24,4) AS amount
FROM invoices i
JOIN slices s ON s.client_code = i.client_code AND s.group_id = i.group_id
    AND lower(rtrim(s.block, ' ')) = lower(rtrim(i.source_block, ' '))
WHERE feed = 'ledger' AND i.group_id <> -1
    AND (contains(lower(generator_text), lower(generator)) OR contains(lower(generator_text), lower(alias_definitive)))
GROUP BY ALL
