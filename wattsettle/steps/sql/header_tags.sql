SELECT header_id, distributor_code || '|' || distributor_name || '|' || generator_text || '|' || supplier_name
    || '|' || contract_code || '|' || contract_text AS tag
FROM billing_headers
