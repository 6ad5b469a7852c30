-- The words of each document that lie in a window of ten words of a benchmark item.
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM placed
), hits AS (
    SELECT own.doc_id, item.item_id::VARCHAR AS item_id,
           unnest(range(own.place, own.place + least(item.n_words, 10))) AS place
    FROM (FROM runs WHERE doc_id IS NOT NULL) AS own
    JOIN (FROM runs WHERE doc_id IS NULL AND place <= greatest(n_words - 9, 1)) AS item
      ON own.word = item.word AND starts_with(own.run, item.run)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
