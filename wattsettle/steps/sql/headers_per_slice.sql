-- uses: slices, slice_headers
SELECT contract_no, group_id, count(header_id) AS headers
FROM slices LEFT JOIN slice_headers USING (contract_no, group_id)
GROUP BY ALL
