-- uses: slice_headers, slice_billing_v2, slice_billing_v3
WITH claims AS (
    SELECT 1 AS layout, contract_no, group_id, [header_id::VARCHAR] AS source_row, withdrawn_kwh AS kwh
        FROM slice_headers
    UNION
    SELECT 2, contract_no, group_id, [unpack(COLUMNS(* EXCLUDE (contract_no, group_id, group_name))::VARCHAR)], energy
    FROM slice_billing_v2
    UNION
    SELECT 3, contract_no, group_id,
        [unpack(COLUMNS(* EXCLUDE (contract_no, point, distributor_name, generator_text, contract_code,
            withdrawn_kwh, withdrawn_kw))::VARCHAR)], energy
    FROM slice_billing_v3
)
SELECT layout, a.contract_no AS contract_no_a, a.group_id AS group_id_a, b.contract_no AS contract_no_b,
    b.group_id AS group_id_b, count(*) AS shared_rows, coalesce(sum(a.kwh), 0)::DECIMAL(24,4) AS kwh
FROM claims a JOIN claims b USING (layout, source_row)
WHERE [a.contract_no, a.group_id] < [b.contract_no, b.group_id]
GROUP BY ALL
