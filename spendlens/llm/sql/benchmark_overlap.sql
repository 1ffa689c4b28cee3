-- The words of each document that lie in ten consecutive words of a benchmark item, by trying every run.
WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT
        *,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), runs AS (
    SELECT is_item, id, place, size, array_to_string(run[:size], ' ') AS passage
    FROM ahead, sizes
    WHERE len(run) >= size AND (NOT is_item OR size = least(n_words, 10))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM runs AS doc JOIN runs AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(found.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
