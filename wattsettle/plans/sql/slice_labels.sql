-- uses: slices
-- Each slice with the folded labels that its client's maps tie to its group.
SELECT DISTINCT s.*, l.kind, lower(rtrim(l.label, ' ')) AS label
FROM slices s JOIN lookups l ON l.client_code = s.client_code AND l.group_id = s.group_id
