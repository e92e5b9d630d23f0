SELECT header_id, strftime(month, '%d-%m-%Y') AS month_text, year(month)::INT AS year, month(month)::INT AS month_no
FROM billing_headers
