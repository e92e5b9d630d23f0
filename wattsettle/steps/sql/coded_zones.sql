SELECT month, point_id, zone_id, zone_id::VARCHAR AS zone FROM billing_v3
