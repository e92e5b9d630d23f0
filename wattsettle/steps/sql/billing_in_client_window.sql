WITH own AS (FROM contracts WHERE client_code = (SELECT min(client_code) FROM contracts))
SELECT * FROM billing_v3 WHERE month BETWEEN (SELECT min(period_start) FROM own) AND (SELECT max(period_end) FROM own)
