WITH RECURSIVE uses AS (
    SELECT DISTINCT lower(rtrim(point, ' ')) AS point, meter_key FROM metered WHERE measure = 'energy'
        AND point IS NOT NULL
),
reach AS (
    SELECT point, point AS other FROM uses
    UNION
    SELECT r.point, b.point FROM reach r JOIN uses a ON a.point = r.other JOIN uses b ON b.meter_key = a.meter_key
)
SELECT r.point, min(other) AS site, count(DISTINCT other) AS site_points, count(DISTINCT meter_key) AS site_meters
FROM reach r JOIN uses u ON u.point = r.other
GROUP BY r.point
