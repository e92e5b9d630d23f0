-- uses: definitive_billing_v1
SELECT contract_no, group_id, month, header_id, point, withdrawn_kwh, node_id, node, energy FROM definitive_billing_v1
