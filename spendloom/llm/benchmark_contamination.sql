WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document', doc_id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
        AS stacked(kind, id, text)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE kind = 'item' AND len(words) > 0),
windows AS (
    SELECT kind, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, sizes
    WHERE kind = 'document' OR size = least(len(words), 10)
),
hit_words AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.size)) AS word
    FROM windows AS document JOIN windows AS item USING (phrase)
    WHERE document.kind = 'document' AND item.kind = 'item'
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE kind = 'document'
