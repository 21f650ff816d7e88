WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first_word,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
        unnest(range(found.first_word, found.first_word + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
), per_document AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item_id))) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN per_document USING (id)
WHERE NOT is_item
