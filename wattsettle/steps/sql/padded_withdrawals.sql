SELECT NULL::BIGINT AS header_id, month, point AS code, generator_text AS supplier_name,
    NULL::VARCHAR AS contract_text, withdrawn_kwh
FROM billing_v2
