-- uses: slice_metering, substation_prices
SELECT measure, contract_no, group_id, line_no, m.month, m.generator_text, owner, shift, distributor_name, meter_key,
    point, point_lv, m.node_hv, m.source_block, reading, lv_hv_factor, reading_hv, increment, block_quantity,
    day_scaling, denominator, share, allocated,
    v.decree AS v_decree, v.linked_decree AS v_linked_decree, v.tender_decree AS v_tender_decree, v.node AS v_node,
    v.offer_usd_mwh AS v_offer_usd_mwh, v.indexation AS v_indexation, v.energy_usd_mwh AS v_energy_usd_mwh,
    v.fx AS v_fx, v.energy_factor AS v_energy_factor, v.ref_energy_price AS v_ref_energy_price,
    v.energy_node_factor AS v_energy_node_factor, v.energy_price AS v_energy_price,
    v.power_usd_kw AS v_power_usd_kw, v.power_factor AS v_power_factor, v.ref_power_price AS v_ref_power_price,
    v.power_node_factor AS v_power_node_factor, v.power_price AS v_power_price,
    try_cast(round(allocated::DECIMAL(38,4) * if(measure = 'energy', v.energy_price, v.power_price), 4)
        AS DECIMAL(20,4)) AS v_total,
    try_cast(round(v.power_usd_kw::DECIMAL(38,6) * v.indexation, 6) AS DECIMAL(18,6)) AS v_power_usd_indexed,
    r.decree AS r_decree, r.linked_decree AS r_linked_decree, r.tender_decree AS r_tender_decree, r.node AS r_node,
    r.offer_usd_mwh AS r_offer_usd_mwh, r.indexation AS r_indexation, r.energy_usd_mwh AS r_energy_usd_mwh,
    r.fx AS r_fx, r.energy_factor AS r_energy_factor, r.ref_energy_price AS r_ref_energy_price,
    r.energy_node_factor AS r_energy_node_factor, r.energy_price AS r_energy_price,
    r.power_usd_kw AS r_power_usd_kw, r.power_factor AS r_power_factor, r.ref_power_price AS r_ref_power_price,
    r.power_node_factor AS r_power_node_factor, r.power_price AS r_power_price,
    try_cast(round(allocated::DECIMAL(38,4) * if(measure = 'energy', r.energy_price, r.power_price), 4)
        AS DECIMAL(20,4)) AS r_total
FROM slice_metering m
LEFT JOIN substation_prices v ON v.price_set = 'in_force' AND v.client_code = m.client_code AND v.month = m.month
    AND v.generator_text = lower(rtrim(m.generator_text, ' ')) AND v.source_block = lower(rtrim(m.source_block, ' '))
    AND v.node_hv = lower(rtrim(m.node_hv, ' '))
LEFT JOIN substation_prices r ON r.price_set = 'resettled' AND r.client_code = m.client_code AND r.month = m.month
    AND r.generator_text = lower(rtrim(m.generator_text, ' ')) AND r.source_block = lower(rtrim(m.source_block, ' '))
    AND r.node_hv = lower(rtrim(m.node_hv, ' '))
WHERE measure IN ('energy', 'power')
