SELECT file_name, row_no, generate_subscripts(nodes, 1)::INT AS entry_no, unnest(nodes) AS entry FROM billing_uploads
