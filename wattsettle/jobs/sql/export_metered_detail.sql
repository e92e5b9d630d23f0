-- uses: metered_energy_valued
SELECT contract_no, group_id,
    row_number() OVER (
        PARTITION BY contract_no, group_id
        ORDER BY month NULLS FIRST, generator_text NULLS FIRST, owner NULLS FIRST, point NULLS FIRST,
            node_hv NULLS FIRST, source_block NULLS FIRST, line_no NULLS FIRST, allocated NULLS FIRST,
            v_total NULLS FIRST, r_total NULLS FIRST) AS row_no,
    month, generator_text, owner, point, node_hv, source_block, line_no, allocated, v_total, r_total
FROM metered_energy_valued
