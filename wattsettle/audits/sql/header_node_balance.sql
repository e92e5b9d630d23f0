SELECT header_id, month,
    CASE WHEN h.header_id IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'
        WHEN withdrawn_kwh IS NULL OR node_kwh IS NULL THEN 'no_quantity'
        WHEN 10 * abs(node_kwh - withdrawn_kwh) > abs(withdrawn_kwh) THEN 'unbalanced' END AS finding,
    coalesce(lines, 0) AS node_lines, withdrawn_kwh, node_kwh
FROM billing_headers h
FULL JOIN (
    SELECT header_id, count(*) AS lines, sum(energy)::DECIMAL(24,4) AS node_kwh FROM billing_nodes GROUP BY header_id
) USING (header_id)
WHERE finding IS NOT NULL
