-- uses: slices
SELECT contract_no, group_id, month, billing_id, point_id, point, withdrawn_kwh, node_id, energy
FROM billing_v3
JOIN (SELECT DISTINCT * FROM billing_v3_dictionary)
    USING (billing_id, month, distributor_id, generator_id, contract_id, point_id)
JOIN slices USING (group_id)
WHERE lower(rtrim(price_version, ' ')) = 'itd' AND contains(lower(contract_code), lower(block))
    AND (contains(lower(generator_text), lower(generator)) OR contains(lower(generator_text), lower(alias_definitive)))
