-- uses: calendar_months, slice_metering
SELECT contract_no, group_id, month, max(if(measure = 'energy', 1, 0)) AS has_metering
FROM calendar_months LEFT JOIN slice_metering USING (contract_no, group_id, month)
GROUP BY ALL
