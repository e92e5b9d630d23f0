SELECT *, row_count > 0 AS passed
FROM (
    SELECT 'contracts', count(*) FROM contracts
    UNION ALL SELECT 'lookups', count(*) FROM lookups
    UNION ALL SELECT 'month_terms', count(*) FROM month_terms
    UNION ALL SELECT 'billing_uploads', count(*) FROM billing_uploads
    UNION ALL SELECT 'billing_headers', count(*) FROM billing_headers
    UNION ALL SELECT 'billing_nodes', count(*) FROM billing_nodes
    UNION ALL SELECT 'billing_v2', count(*) FROM billing_v2
    UNION ALL SELECT 'billing_v3', count(*) FROM billing_v3
    UNION ALL SELECT 'billing_v3_dictionary', count(*) FROM billing_v3_dictionary
    UNION ALL SELECT 'invoices', count(*) FROM invoices
    UNION ALL SELECT 'metered', count(*) FROM metered
    UNION ALL SELECT 'prices', count(*) FROM prices
) counts(table_name, row_count)
