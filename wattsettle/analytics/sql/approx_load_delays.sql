SELECT client_code, feed, document_type, len(days) AS row_count, days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days, days[(99 * len(days) + 99) // 100] AS p99_days, days[-1] AS max_days
FROM (
    SELECT client_code, feed, document_type, list_sort(list((loaded_at::DATE - last_day(month))::INT)) AS days
    FROM invoices
    WHERE feed IN ('current', 'ledger') AND month IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY ALL
)
