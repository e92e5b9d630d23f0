SELECT *, count(*) AS row_count
FROM (
    SELECT 'invoices' AS table_name, client_code, feed AS source, month, NULL::BIGINT AS header_block FROM invoices
    UNION ALL SELECT 'metered', client_code, measure, month, NULL FROM metered
    UNION ALL SELECT 'prices', client_code, price_set, month, NULL FROM prices
    UNION ALL SELECT 'billing_headers', NULL, NULL, month, NULL FROM billing_headers
    UNION ALL SELECT 'billing_v2', NULL, NULL, month, NULL FROM billing_v2
    UNION ALL SELECT 'billing_v3', NULL, NULL, month, NULL FROM billing_v3
    UNION ALL SELECT 'billing_v3_dictionary', NULL, NULL, month, NULL FROM billing_v3_dictionary
    UNION ALL SELECT 'billing_nodes', NULL, NULL, NULL, (header_id >> 20) & 4095 FROM billing_nodes
)
GROUP BY ALL
