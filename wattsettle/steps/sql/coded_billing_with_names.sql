-- uses: distributor_groups
SELECT month, point_id, group_id, group_name, node_id,
    (SELECT min(label) FROM lookups l WHERE l.kind = 'node' AND l.node_id = b.node_id) AS node, energy
FROM billing_v3 b LEFT JOIN distributor_groups USING (group_id)
