SELECT search_text, month, count(*) AS row_count, coalesce(sum(energy), 0)::DECIMAL(24,4) AS energy,
    coalesce(sum(energy_total), 0)::DECIMAL(24,4) AS energy_total
FROM billing_v2
JOIN (VALUES ('D''Orvane'), ('(100%)'), ('Z_T'), (''' OR ''1''=''1')) searches(search_text)
    ON contains(lower(generator_text), lower(search_text))
WHERE lower(rtrim(price_version, ' ')) = 'itd'
GROUP BY ALL
