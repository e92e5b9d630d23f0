SELECT month, lower(rtrim(contract_code, ' ')) AS contract_code, lower(rtrim(point, ' ')) AS point,
    string_agg(DISTINCT layout, ',' ORDER BY layout) AS layouts,
    max(withdrawn_kwh) FILTER (layout = '1') AS kwh_v1,
    max(withdrawn_kwh) FILTER (layout = '2') AS kwh_v2,
    max(withdrawn_kwh) FILTER (layout = '3') AS kwh_v3
FROM (
    SELECT '1' AS layout, month, contract_code, point, withdrawn_kwh FROM billing_headers
    UNION ALL
    SELECT '2', month, contract_code, point, withdrawn_kwh FROM billing_v2
        WHERE lower(rtrim(price_version, ' ')) = 'itd'
    UNION ALL
    SELECT '3', month, contract_code, point, withdrawn_kwh
    FROM billing_v3_dictionary JOIN billing_v3
        USING (billing_id, month, distributor_id, generator_id, contract_id, point_id)
    WHERE lower(rtrim(price_version, ' ')) = 'itd'
)
WHERE month IS NOT NULL AND contract_code IS NOT NULL AND point IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT layout) > 1
