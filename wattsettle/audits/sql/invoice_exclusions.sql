-- uses: distributor_groups, concept_classes, window_months
WITH lines AS (
    SELECT i.*, (
        SELECT list(contract_no) FROM contracts c
        WHERE c.client_code = i.client_code AND lower(rtrim(block, ' ')) = lower(rtrim(source_block, ' '))
            AND (contains(lower(generator_text), lower(generator))
                OR contains(lower(generator_text), lower(alias_invoice)))
    ) AS contract_nos
    FROM invoices i
    WHERE feed = 'current'
)
SELECT client_code, month, reason, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(24,4) AS amount
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM distributor_groups g WHERE g.group_id = l.group_id) THEN 'no_group'
        WHEN group_id IN (12, 19, 20) THEN 'excluded_group'
        WHEN contract_nos IS NULL THEN 'no_contract'
        WHEN folio IS NULL THEN 'no_folio'
        WHEN NOT EXISTS (FROM concept_classes WHERE label = lower(rtrim(l.concept, ' '))) THEN 'no_class'
        WHEN NOT EXISTS (FROM window_months w WHERE w.month = l.month AND w.group_id = l.group_id
            AND list_contains(l.contract_nos, w.contract_no)) THEN 'outside_window'
        ELSE 'counted' END AS reason
    FROM lines l
)
GROUP BY ALL
