-- uses: slice_headers, slice_billing_v2
SELECT DISTINCT contract_no, group_id, header_id, month,
    strftime(month, '%d-%m-%Y') AS month_text, year(month)::INT AS year, month(month)::INT AS month_no,
    code, distributor_code, distributor_name, generator_text, supplier_name, contract_code, point, contract_text,
    withdrawn_kwh, withdrawn_kw, zone
FROM (
    SELECT * FROM slice_headers
    UNION ALL BY NAME
    SELECT *, point AS code, generator_text AS supplier_name FROM slice_billing_v2
)
