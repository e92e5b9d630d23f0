-- uses: document_amounts
SELECT client_code, folio, i.amount AS invoiced, l.amount AS booked,
    (coalesce(invoiced, 0) - coalesce(booked, 0))::DECIMAL(24,4) AS gap,
    CASE WHEN booked IS NULL THEN 'not_booked' WHEN invoiced IS NULL THEN 'not_invoiced' WHEN gap = 0 THEN 'agrees'
        ELSE 'differs' END AS status
FROM (FROM document_amounts WHERE feed = 'current') i
FULL JOIN (FROM document_amounts WHERE feed = 'ledger') l USING (client_code, folio)
