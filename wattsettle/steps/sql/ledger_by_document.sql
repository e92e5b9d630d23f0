SELECT client_code, folio, account, coalesce(sum(amount), 0)::DECIMAL(24,4) AS amount
FROM invoices
WHERE feed = 'ledger'
GROUP BY ALL
