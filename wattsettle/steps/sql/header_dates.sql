SELECT header_id, month, strftime(month, '%d-%m-%Y') AS shown, strftime(month, '%Y%m%d') AS typed FROM billing_headers
