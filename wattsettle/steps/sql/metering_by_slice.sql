-- uses: slice_metering
SELECT contract_no, group_id, month, line_no, measure, allocated FROM slice_metering
