SELECT * FROM billing_headers
