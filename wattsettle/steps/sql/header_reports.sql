-- uses: slice_headers, slice_catalog
SELECT header_id, client_code, file_name, group_file_name, label
FROM slice_headers JOIN slice_catalog USING (contract_no, group_id)
