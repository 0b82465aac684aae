WITH ngrams AS (
    SELECT *, lag(word) OVER in_text || ' ' || word AS bigram,
        lag(word, 2) OVER in_text || ' ' || lag(word) OVER in_text || ' ' || word AS trigram
    FROM folded_words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), other_occurrences AS (
    SELECT doc_id, place, greatest(count(*) OVER () - 1, 1) AS words,
        count(word) OVER (PARTITION BY word) - 1 AS unigrams,
        count(bigram) OVER (PARTITION BY bigram) - 1 AS bigrams,
        count(trigram) OVER (PARTITION BY trigram) - 1 AS trigrams
    FROM ngrams
), scores AS (
    SELECT doc_id, unigrams,
        CASE
            WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER in_order
            WHEN bigrams > 0 THEN pow(0.4, least(place, 3) - 2) * bigrams / lag(unigrams) OVER in_order
            WHEN unigrams > 0 THEN pow(0.4, least(place, 3) - 1) * unigrams / words
            ELSE pow(0.4, least(place, 3)) / words
        END AS score
    FROM other_occurrences
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(score) FILTER (unigrams = 0) AS n_unseen,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
