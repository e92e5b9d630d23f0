-- uses: slices, contract_statement
SELECT (4 - bit_count(grouping(client_code, tender, generator, block)))::INT AS depth,
    client_code, tender, generator, block, count(*) AS slices,
    coalesce(sum(d), 0)::DECIMAL(24,4) AS difference, coalesce(sum(i), 0)::DECIMAL(24,4) AS interest,
    coalesce(sum(t), 0)::DECIMAL(24,4) AS total,
    coalesce(sum(t) FILTER (t > 0), 0)::DECIMAL(24,4) AS receivable,
    coalesce(sum(t) FILTER (t < 0), 0)::DECIMAL(24,4) AS payable
FROM slices
LEFT JOIN (
    SELECT contract_no, group_id, sum(difference) AS d, sum(interest) AS i, sum(total) AS t
    FROM contract_statement GROUP BY ALL
) USING (contract_no, group_id)
GROUP BY ROLLUP (client_code, tender, generator, block)
