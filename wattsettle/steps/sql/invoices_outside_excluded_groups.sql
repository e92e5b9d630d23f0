SELECT client_code, folio, line_no, month, group_id, article, amount FROM invoices WHERE group_id NOT IN (12, 19, 20)
