SELECT line_no, reading, share, try_cast(round(-reading::DECIMAL(38,4) * share, 4) AS DECIMAL(18,4)) AS withdrawn
FROM metered
