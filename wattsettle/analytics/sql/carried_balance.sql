-- uses: monthly_resettlement
WITH RECURSIVE months AS MATERIALIZED (
    SELECT contract_no, group_id, month, difference, daily_rate::DECIMAL(38,8) * day(last_day(month)) AS rate,
        lag(month) OVER (PARTITION BY contract_no, group_id ORDER BY month) AS previous
    FROM monthly_resettlement LEFT JOIN month_terms USING (month)
),
balances AS (
    SELECT contract_no, group_id, month, 0::DECIMAL(24,4) AS opening, 0::DECIMAL(24,4) AS interest, difference,
        difference AS closing
    FROM months
    WHERE previous IS NULL
    UNION ALL
    SELECT m.contract_no, m.group_id, m.month, b.closing, coalesce(round(b.closing * rate, 4), 0) AS earned,
        m.difference, b.closing + earned + m.difference
    FROM balances b JOIN months m ON m.contract_no = b.contract_no AND m.group_id = b.group_id AND m.previous = b.month
)
SELECT * FROM balances
