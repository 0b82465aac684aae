WITH items AS (
    SELECT item_id::VARCHAR AS item_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[start : start + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start FROM items WHERE len(words) > 0)
), windows AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM folded_words)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM windows JOIN item_windows USING (width, phrase)
)
SELECT doc_id, count(DISTINCT folded_words.place) AS n_words, count(DISTINCT hits.place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM documents LEFT JOIN folded_words USING (doc_id) LEFT JOIN hits USING (doc_id, place)
GROUP BY doc_id
