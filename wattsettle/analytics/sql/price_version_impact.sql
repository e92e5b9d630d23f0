WITH amounts AS (
    SELECT month, lower(rtrim(contract_code, ' ')) AS contract_code, lower(rtrim(point, ' ')) AS point,
        lower(rtrim(price_version, ' ')) AS price_version,
        sum(coalesce(energy_total, 0) + coalesce(power_total, 0)) AS amount
    FROM (SELECT DISTINCT * FROM billing_v2)
    GROUP BY 1, 2, 3, 4
)
SELECT month, contract_code, p.price_version, count(*) AS points, sum(p.amount)::DECIMAL(24,4) AS provisional,
    sum(d.amount)::DECIMAL(24,4) AS definitive, sum(d.amount - p.amount)::DECIMAL(24,4) AS change,
    max(abs(d.amount - p.amount))::DECIMAL(24,4) AS largest_change
FROM amounts p JOIN amounts d USING (month, contract_code, point)
WHERE p.price_version <> 'itd' AND d.price_version = 'itd'
GROUP BY ALL
