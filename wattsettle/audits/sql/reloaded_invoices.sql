SELECT client_code, folio, line_no, count(*) AS loads, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at, last(amount ORDER BY loaded_at) AS kept_amount,
    (sum(amount) - kept_amount)::DECIMAL(24,4) AS surplus_amount, count(DISTINCT amount) > 1 AS changed
FROM (
    SELECT client_code, folio, line_no, loaded_at, coalesce(max(amount), 0) AS amount
    FROM invoices
    WHERE feed = 'current' AND folio IS NOT NULL AND line_no IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY client_code, folio, line_no
HAVING loads > 1
