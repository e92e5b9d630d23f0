-- uses: document_amounts
SELECT client_code, folio, weight, running_weight::DECIMAL(24,4) AS running_weight,
    len([mark FOR mark IN range(1, 201) IF 400 * (running_weight - weight) < whole * (2 * mark - 1)
        AND 400 * running_weight >= whole * (2 * mark - 1)])::INT AS hits
FROM (
    SELECT client_code, folio, abs(amount) AS weight,
        sum(abs(amount)) OVER (PARTITION BY client_code ORDER BY folio) AS running_weight,
        sum(abs(amount)) OVER (PARTITION BY client_code) AS whole
    FROM document_amounts
    WHERE feed = 'current'
)
WHERE hits > 0
