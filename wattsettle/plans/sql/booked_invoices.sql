-- uses: slices
SELECT s.contract_no, s.group_id, s.group_name, generator_text, month, source_block, contract_name AS customer_name,
    loaded_at AS posted_at, document_type AS folio_prefix, -1::BIGINT AS account, article, folio,
    sum(amount)::DECIMAL(24,4) AS amount
FROM invoices i
JOIN slices s ON s.client_code = i.client_code AND s.group_id = i.group_id
    AND lower(rtrim(s.block, ' ')) = lower(rtrim(i.source_block, ' '))
WHERE feed = 'current' AND i.group_id <> -1 AND month BETWEEN period_start AND period_end
    AND lower(rtrim(article, ' ')) IN ('venta ppa energia', 'venta ppa potencia')
    AND (contains(lower(generator_text), lower(generator)) OR contains(lower(generator_text), lower(alias_metered)))
GROUP BY ALL
