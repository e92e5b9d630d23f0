SELECT meter_key, month, shift, count(*) AS claims, sum(share)::DECIMAL(22,8) AS share_sum
FROM (
    SELECT meter_key, month, shift, max(share) AS share
    FROM metered
    WHERE measure = 'energy'
        AND COLUMNS(['meter_key', 'month', 'shift', 'generator_text', 'source_block', 'share']) IS NOT NULL
    GROUP BY meter_key, month, shift, client_code, lower(rtrim(generator_text, ' ')), lower(rtrim(source_block, ' '))
)
GROUP BY ALL
HAVING share_sum > 1.000001
