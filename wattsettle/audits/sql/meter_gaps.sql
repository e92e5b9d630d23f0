SELECT meter_key, (month + INTERVAL 1 MONTH)::DATE AS gap_from, (next_read - INTERVAL 1 MONTH)::DATE AS gap_to,
    (date_diff('month', month, next_read) - 1)::INT AS months
FROM (
    SELECT *, lead(month) OVER (PARTITION BY meter_key ORDER BY month) AS next_read
    FROM (
        SELECT DISTINCT meter_key, date_trunc('month', month) AS month
        FROM metered
        WHERE measure = 'energy' AND meter_key IS NOT NULL AND month IS NOT NULL AND reading IS NOT NULL
    )
)
WHERE months > 0
