-- uses: slices, window_months
SELECT contract_no, group_id, client_code, tender, generator, block, group_name,
    strftime(period_start, '%Y%m%d') AS window_from,
    strftime(period_end, '%Y%m%d') AS window_to,
    (SELECT count(*) FROM window_months w WHERE w.contract_no = s.contract_no
        AND w.group_id = s.group_id)::INT AS months,
    regexp_replace(format('{} {} {} {}-{}.xlsx', tender, generator, block, group_id, group_name),
        '[/\\:*?"<>|\x00-\x1f]', '_', 'g') AS file_name,
    regexp_replace(format('{}-{}.xlsx', group_id, group_name), '[/\\:*?"<>|\x00-\x1f]', '_', 'g') AS group_file_name,
    alias_metered || '_' || block AS label
FROM slices s
