SELECT client_code, gap_start, gap_end, gap_end - gap_start + 1 AS missing, (
    SELECT count(DISTINCT folio) FROM invoices i
    WHERE i.client_code = g.client_code AND feed IN ('legacy', 'ledger') AND folio BETWEEN gap_start AND gap_end
) AS found_elsewhere
FROM (
    SELECT client_code, lag(folio) OVER (PARTITION BY client_code ORDER BY folio) + 1 AS gap_start, folio - 1 AS gap_end
    FROM (SELECT DISTINCT client_code, folio FROM invoices WHERE feed = 'current' AND folio IS NOT NULL)
) g
WHERE gap_start <= gap_end
