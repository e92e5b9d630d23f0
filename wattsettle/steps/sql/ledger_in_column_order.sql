-- uses: booked_ledger
SELECT * FROM booked_ledger ORDER BY 1, 2, 4 NULLS FIRST, 5 NULLS FIRST
