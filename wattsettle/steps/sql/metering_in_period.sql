SELECT line_no, client_code, measure, month, allocated
FROM metered
WHERE month BETWEEN (SELECT min(period_start) FROM contracts) AND (SELECT max(period_end) FROM contracts)
