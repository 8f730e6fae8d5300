-- The words of each document that lie in a ten-word window of a benchmark item, by comparing texts.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
starts AS (SELECT side, id, words, unnest(range(1, len(words) + 1)) AS first_word FROM worded),
windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS size,
           array_to_string(words[first_word:first_word + 9], ' ') AS passage
    FROM starts
    WHERE side = 'item' AND first_word <= greatest(len(words) - 9, 1)
),
passages AS (
    SELECT id, first_word, size, array_to_string(words[first_word:first_word + size - 1], ' ') AS passage
    FROM starts JOIN (SELECT DISTINCT size FROM windows) AS sizes ON first_word + size - 1 <= len(words)
    WHERE side = 'document'
),
hit_words AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(first_word, first_word + size)) AS word_no
    FROM passages JOIN windows USING (size, passage)
),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           array_to_string(list_sort(list_distinct(list(item))), ',') AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
