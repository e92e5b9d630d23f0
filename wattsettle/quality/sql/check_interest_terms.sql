-- uses: contract_statement
SELECT month, if(due_date IS NULL OR payment_date IS NULL, 'dates', 'rate') AS lacks,
    count(*) FILTER (difference <> 0) AS slices,
    coalesce(sum(difference) FILTER (difference > 0), 0)::DECIMAL(24,4) AS receivable,
    coalesce(sum(difference) FILTER (difference < 0), 0)::DECIMAL(24,4) AS payable
FROM contract_statement
WHERE interest_factor IS NULL
GROUP BY ALL
