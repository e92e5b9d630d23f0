-- uses: distributor_groups
SELECT DISTINCT header_id, client_code, group_id, group_name
FROM billing_headers
JOIN lookups ON kind = 'tag_v1'
    AND lower(rtrim(label, ' ')) = lower(rtrim(distributor_code || '|' || distributor_name || '|' || generator_text
        || '|' || supplier_name || '|' || contract_code || '|' || contract_text, ' '))
JOIN distributor_groups USING (group_id)
WHERE group_id NOT IN (12, 19, 20)
