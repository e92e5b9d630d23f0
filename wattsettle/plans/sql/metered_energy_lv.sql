-- uses: slice_metering
SELECT DISTINCT contract_no, group_id, 'R_G' AS record_type, month, generator_text, owner, shift, distributor_name,
    meter_key, point, point_lv, source_block, increment, share, -reading AS reading_kwh,
    try_cast(round(-reading::DECIMAL(38,4) * share, 4) AS DECIMAL(18,4)) AS consumption_kwh
FROM slice_metering
WHERE measure = 'energy'
