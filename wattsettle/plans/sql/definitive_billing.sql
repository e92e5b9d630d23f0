-- uses: definitive_billing_v1, definitive_billing_v2, definitive_billing_v3
SELECT b.*
FROM (FROM definitive_billing_v1 UNION FROM definitive_billing_v2 UNION FROM definitive_billing_v3) b
JOIN contracts c ON c.contract_no = b.contract_no AND b.month BETWEEN c.period_start AND c.period_end
