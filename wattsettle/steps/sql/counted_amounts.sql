SELECT client_code, folio, line_no, amount, coalesce(amount, 0) AS counted FROM invoices
