-- uses: unmapped_tags, known_tags
-- levenshtein() counts bytes here, so each pair's non-ASCII letters are first exchanged for capitals,
-- which folded texts do not have.
WITH pairs AS (
    SELECT client_code, layout, tag, known_tag, group_id,
        array_to_string(list_distinct(regexp_extract_all(tag || known_tag, '[^\x00-\x7f]')), '') AS letters,
        levenshtein(translate(tag, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(known_tag, letters, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM unmapped_tags JOIN known_tags USING (client_code, layout)
    WHERE abs(length(tag) - length(known_tag)) <= 2
)
SELECT client_code, layout, tag, known_tag, group_id, distance
FROM unmapped_tags LEFT JOIN (FROM pairs WHERE distance <= 2) USING (client_code, layout, tag)
WHERE tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_code, layout, tag ORDER BY distance, known_tag, group_id) = 1
