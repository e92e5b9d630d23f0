-- uses: slices, window_months, contract_statement
WITH client_months AS (
    SELECT client_code, month FROM window_months JOIN contracts USING (contract_no)
    UNION SELECT client_code, NULL FROM contracts
),
cells AS (
    SELECT s.client_code, s.group_id, s.group_name, s.contract_no, s.alias_metered || '_' || s.block AS label, m.month,
        coalesce(sum(t.total) FILTER (m.month IS NULL OR t.month = m.month), 0)::DECIMAL(24,4) AS total
    FROM slices s
    JOIN client_months m USING (client_code)
    LEFT JOIN contract_statement t ON t.contract_no = s.contract_no AND t.group_id = s.group_id
    GROUP BY ALL
)
SELECT client_code, group_id, coalesce(strftime(month, '%d-%m-%Y'), 'Total') AS row_label, group_name, month,
    list(label ORDER BY contract_no) AS labels, list(total ORDER BY contract_no) AS totals,
    sum(total)::DECIMAL(24,4) AS row_total
FROM cells
GROUP BY ALL
