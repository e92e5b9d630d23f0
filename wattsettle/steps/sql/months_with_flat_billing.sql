-- uses: slice_billing_v2
SELECT contract_no, group_id, month, count(*) AS row_count FROM slice_billing_v2 GROUP BY ALL
