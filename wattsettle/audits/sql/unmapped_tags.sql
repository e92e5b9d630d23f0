-- uses: known_tags
WITH tagged AS (
    SELECT 1 AS layout, month, generator_text, contract_text AS mention, withdrawn_kwh AS kwh,
        lower(rtrim(distributor_code || '|' || distributor_name || '|' || generator_text || '|' || supplier_name
            || '|' || contract_code || '|' || contract_text, ' ')) AS tag
    FROM billing_headers
    UNION ALL
    SELECT 2, month, generator_text, contract_code, energy,
        lower(rtrim(distributor_code || '|' || distributor_name || '|' || generator_text || '|' || contract_code, ' '))
    FROM billing_v2
    WHERE lower(rtrim(price_version, ' ')) = 'itd'
),
concerned AS (
    SELECT *, unnest((
        SELECT list(DISTINCT client_code) FROM contracts
        WHERE contains(lower(mention), lower(block))
            AND (contains(lower(generator_text), lower(generator))
                OR contains(lower(generator_text), lower(alias_definitive)))
    )) AS client_code
    FROM tagged
)
SELECT client_code, layout, tag, count(*) AS row_count, coalesce(sum(kwh), 0)::DECIMAL(24,4) AS kwh,
    min(month) AS first_month, max(month) AS last_month
FROM concerned c
ANTI JOIN known_tags k ON k.client_code = c.client_code AND k.layout = c.layout AND k.known_tag = c.tag
GROUP BY ALL
