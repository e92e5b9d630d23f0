-- uses: monthly_resettlement, interest_terms
SELECT contract_no, group_id, month, billed, definitive, difference, decree, due_date, payment_date, interest_days,
    try_cast(factor AS DECIMAL(12,8)) AS interest_factor,
    coalesce(round(difference * factor, 4), 0)::DECIMAL(24,4) AS interest,
    (difference + interest)::DECIMAL(24,4) AS total
FROM monthly_resettlement LEFT JOIN interest_terms USING (month)
