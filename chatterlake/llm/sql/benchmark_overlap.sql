-- The words of documents with distinct ids that lie in a 10-word window of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS turn,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words,
           len(words) AS n_words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sized AS (
    SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
    UNION ALL
    SELECT * FROM texts, (SELECT DISTINCT least(len(words), 10) FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item
), passages AS (
    SELECT is_item, id, size, place,
           array_to_string(
               (list(word) OVER (PARTITION BY turn, size ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING))[:size],
               ' '
           ) AS passage
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM sized)
    QUALIFY place + size - 1 <= n_words
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
