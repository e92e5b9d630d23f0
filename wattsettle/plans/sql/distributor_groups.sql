SELECT group_id, min(label) AS group_name
FROM lookups
WHERE kind = 'group' AND group_id IS NOT NULL AND label IS NOT NULL
GROUP BY group_id
