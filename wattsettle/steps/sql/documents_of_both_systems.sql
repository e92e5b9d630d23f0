SELECT client_code, folio, line_no, feed, amount
FROM invoices
WHERE folio IS NOT NULL AND feed IN ('current', 'legacy')
QUALIFY feed = min(feed) OVER (PARTITION BY client_code, folio)
