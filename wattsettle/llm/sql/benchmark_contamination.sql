WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark)
),
phrases AS (
    SELECT item_id, width,
        unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS phrase
    FROM (SELECT *, least(len(words), 13) AS width FROM texts WHERE doc_id IS NULL AND len(words) > 0)
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
        FROM (SELECT doc_id, place, run[1 : width] AS phrase FROM runs, (SELECT DISTINCT width FROM phrases))
        JOIN phrases USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
