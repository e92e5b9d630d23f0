WITH monthly AS (
    SELECT [client_code, price_set, lower(rtrim(generator_text, ' ')), lower(rtrim(source_block, ' ')),
        lower(rtrim(node_hv, ' ')), lower(rtrim(node, ' '))] AS series, month, energy_price, power_price
    FROM prices
    WHERE day(month) = 1 AND list_count(series) = 6
    QUALIFY row_number() OVER (
        PARTITION BY series, month ORDER BY energy_price DESC NULLS LAST, power_price DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(month) OVER in_order + INTERVAL 1 MONTH IS DISTINCT FROM month
        OR lag(energy_price) OVER in_order IS DISTINCT FROM energy_price
        OR lag(power_price) OVER in_order IS DISTINCT FROM power_price AS starts
    FROM monthly
    WINDOW in_order AS (PARTITION BY series ORDER BY month)
)
SELECT series[1] AS client_code, series[2] AS price_set, series[3] AS generator_text, series[4] AS source_block,
    series[5] AS node_hv, series[6] AS node, min(month) AS valid_from, max(month) AS valid_to, count(*)::INT AS months,
    energy_price, power_price
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY series ORDER BY month) AS run FROM marked)
GROUP BY series, run, energy_price, power_price
