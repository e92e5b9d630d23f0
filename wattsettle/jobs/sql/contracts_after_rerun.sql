SELECT * REPLACE (
    if(client_code = min(client_code) OVER (), DATE '2022-11-01', period_start) AS period_start,
    if(client_code = min(client_code) OVER (), DATE '2023-04-01', period_end) AS period_end
)
FROM main.contracts
