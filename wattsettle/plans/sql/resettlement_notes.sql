-- uses: contract_statement, issued_invoices
WITH folios AS (
    SELECT contract_no, group_id, month, folio, sum(coalesce(energy_amount, power_amount)) AS invoiced
    FROM issued_invoices WHERE lower(rtrim(document_type, ' ')) = 'fa'
    GROUP BY ALL HAVING invoiced > 0
),
shares AS (
    SELECT contract_no, group_id, month, folio, invoiced, total, (abs(total) * 10000)::HUGEINT AS units,
        coalesce((invoiced * 10000)::HUGEINT, 1) AS part
    FROM contract_statement LEFT JOIN folios USING (contract_no, group_id, month)
    WHERE total != 0
),
cut AS (
    SELECT *, units * part // sum(part) OVER w AS share, units * part % sum(part) OVER w AS lost
    FROM shares WINDOW w AS (PARTITION BY contract_no, group_id, month)
)
SELECT contract_no, group_id, month, folio, if(total > 0, 'ND', 'NC') AS document_type,
    coalesce(invoiced, 0)::DECIMAL(24,4) AS invoiced,
    ((sign(total) * (share + (row_number() OVER (w ORDER BY lost DESC, folio) <= units - sum(share) OVER w)::INT))
        ::DECIMAL(24,0) * 0.0001)::DECIMAL(24,4) AS amount
FROM cut WINDOW w AS (PARTITION BY contract_no, group_id, month)
