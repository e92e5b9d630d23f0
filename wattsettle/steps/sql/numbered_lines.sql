SELECT client_code, folio, line_no, month, group_id, article, amount
FROM invoices
WHERE feed = 'current' AND folio IS NOT NULL
