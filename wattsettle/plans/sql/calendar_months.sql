-- uses: slices
SELECT contract_no, group_id, unnest((SELECT list(month) FROM month_terms)) AS month FROM slices
