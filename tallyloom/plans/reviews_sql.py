"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.reviews`."""

from tallyloom.plans.corpus_sql import STOPWORDS, clean_tokens

_TOKENIZED = f"""
WITH reviews AS (
    SELECT review_id, split, label, {clean_tokens("text")} AS tokens
    FROM film_reviews, {STOPWORDS} WHERE label IS NOT NULL AND text IS NOT NULL),
vocabulary AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, token, count(*) AS n
    FROM (SELECT unnest(tokens) AS token FROM reviews WHERE split = 'train') GROUP BY token)"""

REVIEW_VOCABULARY = (
    f"{_TOKENIZED} SELECT * FROM vocabulary UNION ALL SELECT 0, '<unk>', 0"
)

ENCODED_REVIEWS = f"""{_TOKENIZED},
slots AS (SELECT review_id, unnest(range(256)) AS pos, unnest(tokens[1:256]) AS token FROM reviews),
encoded AS (
    SELECT review_id, list(coalesce(token_id, 0) ORDER BY pos) AS token_ids,
           row_number() OVER (ORDER BY md5('42:split:' || review_id)) AS place, (count(*) OVER ())::DOUBLE AS total
    FROM slots LEFT JOIN vocabulary USING (token) GROUP BY review_id)
SELECT review_id,
       CASE WHEN place <= floor(0.7 * total) THEN 'train'
            WHEN place <= floor(0.7 * total) + floor(0.15 * total) THEN 'valid' ELSE 'test' END AS new_split,
       (label <> 1)::INT AS label, token_ids
FROM encoded JOIN reviews USING (review_id)"""

SHUFFLED_BATCHES = """
SELECT review_id, split, place // 128 AS batch_id, (place % 128)::INT AS slot
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY md5('42:batch:' || review_id)) - 1 AS place
      FROM film_reviews)"""

SPLIT_SIZES_AND_LABELS = """
SELECT coalesce(split, 'all') AS split, count(*) AS n, count(*) - count(label) AS n_unlabelled,
       coalesce(list_sort(list_distinct(list(label))), []) AS labels,
       coalesce(list_sort(list_distinct(list((label <> 1)::INT))), []) AS binary_labels
FROM film_reviews GROUP BY ROLLUP (film_reviews.split)"""

FIRST_REVIEWS = """
SELECT split, row_number() OVER (PARTITION BY split ORDER BY review_id)::INT AS pos, review_id, label, text
FROM film_reviews QUALIFY pos <= 3"""
