WITH monthly AS (
    SELECT meter_key, month, sum(kwh)::DECIMAL(24,4) AS kwh
    FROM (
        SELECT meter_key, month, shift, max(-reading) AS kwh
        FROM metered
        WHERE measure = 'energy' AND COLUMNS(['meter_key', 'month', 'shift', 'reading']) IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT meter_key, month, kwh,
    ((sorted[(months + 1) // 2] + sorted[months // 2 + 1]) * 0.5)::DECIMAL(25,5) AS median_kwh,
    months, CASE WHEN kwh > 3 * median_kwh THEN 'high' WHEN 3 * kwh < median_kwh THEN 'low' END AS finding
FROM monthly
JOIN (SELECT meter_key, count(*) AS months, list(kwh ORDER BY kwh) AS sorted FROM monthly GROUP BY ALL)
    USING (meter_key)
WHERE months >= 6 AND median_kwh > 0 AND finding IS NOT NULL
