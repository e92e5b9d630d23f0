SELECT * EXCLUDE (meter, generator_key, block_key)
FROM (
    SELECT DISTINCT *, if(measure = 'energy', meter_key, point_lv) AS meter,
        lower(rtrim(generator_text, ' ')) AS generator_key, lower(rtrim(source_block, ' ')) AS block_key
    FROM main.metered
)
QUALIFY month IS NULL OR shift IS NULL OR meter IS NULL OR generator_key IS NULL OR block_key IS NULL OR rank() OVER (
    PARTITION BY client_code, measure, month, shift, meter, generator_key, block_key ORDER BY line_no DESC NULLS LAST
) = 1
