-- The tables have no columns named FX or currency.
SELECT table_name, column_name, filled IS NOT NULL AS present, row_count, row_count - filled AS null_rows,
    row_count > 0 AND bool_and(filled IS NOT NULL) OVER (PARTITION BY table_name) AS table_passed
FROM (
    SELECT 'billing_headers', 'header_id', count(*), count(header_id) FROM billing_headers
    UNION ALL SELECT 'billing_headers', 'month', count(*), count(month) FROM billing_headers
    UNION ALL SELECT 'billing_headers', 'generator_text', count(*), count(generator_text) FROM billing_headers
    UNION ALL SELECT 'billing_nodes', 'header_id', count(*), count(header_id) FROM billing_nodes
    UNION ALL SELECT 'billing_nodes', 'energy_total', count(*), count(energy_total) FROM billing_nodes
    UNION ALL SELECT 'billing_v2', 'month', count(*), count(month) FROM billing_v2
    UNION ALL SELECT 'billing_v2', 'price_version', count(*), count(price_version) FROM billing_v2
    UNION ALL SELECT 'billing_v2', 'fx', count(*), count(fx) FROM billing_v2
    UNION ALL SELECT 'billing_v3', 'month', count(*), count(month) FROM billing_v3
    UNION ALL SELECT 'billing_v3', 'group_id', count(*), count(group_id) FROM billing_v3
    UNION ALL SELECT 'billing_v3', 'FX', count(*), NULL FROM billing_v3
    UNION ALL SELECT 'billing_v3_dictionary', 'point_id', count(*), count(point_id) FROM billing_v3_dictionary
    UNION ALL SELECT 'billing_v3_dictionary', 'contract_code', count(*), count(contract_code) FROM billing_v3_dictionary
    UNION ALL SELECT 'invoices', 'folio', count(*), count(folio) FROM invoices
    UNION ALL SELECT 'invoices', 'amount', count(*), count(amount) FROM invoices
    UNION ALL SELECT 'invoices', 'currency', count(*), NULL FROM invoices
    UNION ALL SELECT 'metered', 'month', count(*), count(month) FROM metered
    UNION ALL SELECT 'metered', 'allocated', count(*), count(allocated) FROM metered
    UNION ALL SELECT 'prices', 'month', count(*), count(month) FROM prices
    UNION ALL SELECT 'prices', 'energy_price', count(*), count(energy_price) FROM prices
) counts(table_name, column_name, row_count, filled)
