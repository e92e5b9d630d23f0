-- uses: distributor_groups
SELECT i.client_code, folio, line_no, contract_name, g.group_id, memo, m.month
FROM invoices i
JOIN (
    SELECT DISTINCT client_code, lower(rtrim(label, ' ')) AS label, group_id
    FROM lookups JOIN distributor_groups USING (group_id)
    WHERE kind = 'contract_name' AND group_id NOT IN (12, 19, 20)
) g ON g.client_code = i.client_code AND g.label = lower(rtrim(contract_name, ' '))
LEFT JOIN (SELECT DISTINCT client_code, lower(rtrim(label, ' ')) AS label, month FROM lookups WHERE kind = 'memo') m
    ON m.client_code = i.client_code AND m.label = lower(rtrim(memo, ' '))
WHERE feed = 'legacy'
