-- uses: distributor_groups
SELECT client_code, kind[-1]::INT AS layout, lower(rtrim(label, ' ')) AS known_tag, group_id
FROM lookups JOIN distributor_groups USING (group_id)
WHERE kind IN ('tag_v1', 'tag_v2') AND label IS NOT NULL
