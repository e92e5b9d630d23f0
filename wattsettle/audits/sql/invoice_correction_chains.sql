-- uses: document_amounts
WITH RECURSIVE current_documents AS (
    SELECT client_code, folio, amount FROM document_amounts WHERE feed = 'current'
),
parents AS (
    SELECT i.client_code, i.folio, min(d.folio) AS parent_folio
    FROM invoices i
    JOIN current_documents d ON d.client_code = i.client_code AND d.folio < i.folio
        AND d.folio = try_cast(regexp_extract(lower(memo), '^corrige folio ([0-9]{1,18})([^0-9]|$)', 1) AS BIGINT)
    WHERE i.feed = 'current'
    GROUP BY ALL
),
chains AS (
    SELECT client_code, folio, NULL::BIGINT AS parent_folio, folio AS root_folio, 0 AS depth
    FROM current_documents ANTI JOIN parents USING (client_code, folio)
    UNION ALL
    SELECT p.client_code, p.folio, p.parent_folio, c.root_folio, c.depth + 1
    FROM chains c JOIN parents p ON p.client_code = c.client_code AND p.parent_folio = c.folio
)
SELECT *, (sum(amount) OVER (PARTITION BY client_code, root_folio))::DECIMAL(24,4) AS net_amount
FROM chains JOIN current_documents USING (client_code, folio)
