-- uses: calendar_months, slice_invoices, definitive_billing_v1, slice_billing_v2, slice_billing_v3
WITH seen AS (
    SELECT contract_no, group_id, month, 'invoice' AS source FROM slice_invoices
    UNION SELECT contract_no, group_id, month, 'header' FROM definitive_billing_v1
    UNION SELECT contract_no, group_id, month, 'flat' FROM slice_billing_v2
    UNION SELECT contract_no, group_id, month, 'coded' FROM slice_billing_v3
)
SELECT *,
    CASE WHEN has_invoices = 1 THEN 'FACT_EMITIDA' WHEN has_estimate = 1 THEN 'FACT_EST_EFACT'
        ELSE 'SIN_DATA' END AS billed_source,
    if(has_definitive = 1, 'EFACT_CNE', 'SIN_DATA') AS definitive_source
FROM (
    SELECT contract_no, group_id, month, max(if(source = 'invoice', 1, 0)) AS has_invoices,
        max(if(source = 'header', 1, 0)) AS has_estimate, max(if(source <> 'invoice', 1, 0)) AS has_definitive
    FROM calendar_months LEFT JOIN seen USING (contract_no, group_id, month)
    GROUP BY ALL
)
