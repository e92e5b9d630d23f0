-- uses: slices
SELECT contract_no, group_id, month
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', period_start), period_end, INTERVAL 1 MONTH))::DATE AS month
    FROM slices
)
WHERE month >= period_start
