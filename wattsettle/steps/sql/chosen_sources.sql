-- uses: data_availability
SELECT contract_no, group_id, billed_source, definitive_source, count(*) AS months FROM data_availability GROUP BY ALL
