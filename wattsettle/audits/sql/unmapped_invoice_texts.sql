SELECT client_code, kind, label, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(24,4) AS amount
FROM (
    SELECT client_code, kind, lower(rtrim(spelled, ' ')) AS label, amount
    FROM invoices UNPIVOT INCLUDE NULLS (spelled FOR kind IN (concept, contract_name, memo))
    WHERE feed = 'legacy' OR (feed = 'current' AND kind = 'concept')
) t
WHERE NOT EXISTS (
    FROM lookups l
    WHERE l.kind = t.kind AND lower(rtrim(l.label, ' ')) = t.label AND (l.kind = 'concept'
        OR l.client_code = t.client_code)
)
GROUP BY ALL
