SELECT feed, client_code, folio, coalesce(sum(amount), 0)::DECIMAL(24,4) AS amount
FROM (SELECT DISTINCT * FROM invoices WHERE folio IS NOT NULL)
GROUP BY ALL
