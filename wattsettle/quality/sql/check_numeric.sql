-- uses: upload_entries
-- Bounds are compared as doubles here, which is exact for numbers of up to 15 digits.
SELECT file_name, row_no, entry_no, field,
    CASE WHEN cell IS NULL THEN if(field = 'kw_text', 'ok', 'missing')
        WHEN NOT regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *')
            THEN 'not_a_number'
        WHEN try_cast(cell AS DOUBLE) < 0 THEN 'below_min'
        WHEN try_cast(cell AS DOUBLE) <= if(field LIKE '%price', 1e6, 1e9) THEN 'ok'
        ELSE 'above_max' END AS verdict,
    if(verdict = 'ok', round(try_cast(cell AS DECIMAL(38,24)), 6), NULL)::DECIMAL(18,6) AS value
FROM (
    SELECT file_name, row_no, 0 AS entry_no, unnest(['kwh_text', 'kw_text']) AS field,
        unnest([kwh_text, kw_text]) AS cell
    FROM billing_uploads
    UNION ALL
    SELECT file_name, row_no, entry_no, unnest(['energy', 'energy_price', 'power', 'power_price']),
        unnest([entry.energy, entry.energy_price, entry.power, entry.power_price])
    FROM upload_entries
)
