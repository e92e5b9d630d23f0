-- uses: metered_valued
SELECT contract_no, group_id,
    (row_number() OVER (PARTITION BY contract_no, group_id ORDER BY abs(difference) DESC, point_lv))::INT AS place,
    point_lv, billed, definitive, difference,
    (sum(difference) OVER (PARTITION BY contract_no, group_id))::DECIMAL(24,4) AS slice_difference
FROM (
    SELECT contract_no, group_id, point_lv, sum(v_total)::DECIMAL(24,4) AS billed,
        sum(r_total)::DECIMAL(24,4) AS definitive, sum(r_total - v_total)::DECIMAL(24,4) AS difference
    FROM metered_valued
    WHERE point_lv IS NOT NULL AND v_total IS NOT NULL AND r_total IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
