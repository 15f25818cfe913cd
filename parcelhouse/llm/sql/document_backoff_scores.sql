-- Every word's stupid-backoff trigram score, from the counts of all other documents.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words FROM documents
), grams AS (
    SELECT doc_id, lag(c, 2, '^') OVER in_order AS a, lag(c, 1, '^') OVER in_order AS b, c, place
    FROM (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT
        doc_id, place,
        count(*) OVER (PARTITION BY a, b, c) - count(*) OVER (PARTITION BY a, b, c, doc_id) AS trigrams,
        count(*) OVER (PARTITION BY b, c) - count(*) OVER (PARTITION BY b, c, doc_id) AS bigrams,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY c, doc_id) AS unigrams,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS all_words,
        count(*) FILTER (place = 1) OVER () - 1 AS starts
    FROM grams
), scored AS (
    SELECT
        doc_id, unigrams,
        CASE
            WHEN trigrams > 0 THEN trigrams / coalesce(lag(bigrams) OVER in_order, starts)
            WHEN bigrams > 0 THEN 0.4 * bigrams / coalesce(lag(unigrams) OVER in_order, starts)
            WHEN unigrams > 0 THEN 0.16 * unigrams / all_words
            ELSE 0.064 / all_words
        END AS score
    FROM elsewhere
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id, count(score) AS n_words, count(*) FILTER (unigrams = 0) AS n_unknown,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
