SELECT billing_id, month, distributor_id, generator_id, contract_id, point_id,
    if(found IS NULL, 'missing', 'ambiguous') AS finding, coalesce(found, 0) AS entries, count(*) AS fact_rows,
    sum(coalesce(energy_total, 0) + coalesce(power_total, 0))::DECIMAL(24,4) AS amount
FROM (SELECT DISTINCT * FROM billing_v3)
LEFT JOIN (
    SELECT billing_id, month, distributor_id, generator_id, contract_id, point_id, count(*) AS found
    FROM (SELECT DISTINCT * FROM billing_v3_dictionary) GROUP BY ALL
) USING (billing_id, month, distributor_id, generator_id, contract_id, point_id)
WHERE entries <> 1
GROUP BY ALL
