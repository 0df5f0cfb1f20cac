WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM (SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
          FROM texts)),
windows AS (SELECT item_id, passage FROM passages WHERE doc_id IS NULL AND place <= greatest(n - 9, 1)),
hits AS (
    SELECT doc_id, w.item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM passages p, (SELECT DISTINCT len(passage) AS size FROM windows), windows w
    WHERE doc_id IS NOT NULL AND p.passage[:size] = w.passage AND len(w.passage) = size)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
