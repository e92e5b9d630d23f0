-- uses: definitive_billing_v1, definitive_billing_v2
SELECT * FROM definitive_billing_v1 UNION SELECT * FROM definitive_billing_v2
