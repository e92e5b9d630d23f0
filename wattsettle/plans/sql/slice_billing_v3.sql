-- uses: slices
SELECT s.contract_no, s.group_name, b.*,
    d.point, d.distributor_name, d.generator_text, d.contract_code, d.withdrawn_kwh, d.withdrawn_kw
FROM billing_v3 b
JOIN billing_v3_dictionary d USING (billing_id, month, distributor_id, generator_id, contract_id, point_id)
JOIN slices s ON s.group_id = b.group_id
WHERE lower(rtrim(b.price_version, ' ')) = 'itd'
    AND contains(lower(d.contract_code), lower(s.block))
    AND (contains(lower(d.generator_text), lower(s.generator))
        OR contains(lower(d.generator_text), lower(s.alias_definitive)))
