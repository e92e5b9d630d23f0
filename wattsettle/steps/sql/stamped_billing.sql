SELECT month, contract_code, point, node, TIMESTAMP '2026-01-01' AS created_at FROM billing_v2
