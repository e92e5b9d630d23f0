WITH lines AS (
    SELECT client_code, folio, line_no, feed, month, group_id, loaded_at, amount FROM invoices WHERE feed = 'current'
    UNION ALL
    SELECT client_code, folio, line_no, feed,
        (SELECT min(l.month) FROM lookups l WHERE kind = 'memo' AND l.client_code = i.client_code
            AND lower(rtrim(label, ' ')) = lower(rtrim(i.memo, ' '))),
        (SELECT min(l.group_id) FROM lookups l WHERE kind = 'contract_name' AND l.client_code = i.client_code
            AND lower(rtrim(label, ' ')) = lower(rtrim(i.contract_name, ' '))),
        loaded_at, amount
    FROM invoices i
    WHERE feed = 'legacy'
)
SELECT client_code, folio, line_no, feed AS origin, count(DISTINCT feed) OVER line = 2 AS in_both,
    month, group_id, loaded_at, amount
FROM lines
WHERE folio IS NOT NULL AND line_no IS NOT NULL
WINDOW line AS (PARTITION BY client_code, folio, line_no)
QUALIFY row_number() OVER (line ORDER BY feed, loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
    month DESC NULLS LAST, group_id DESC NULLS LAST) = 1
