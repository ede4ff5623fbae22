"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.sentences`."""

from tallyloom.plans.evaluation_sql import class_metrics_sql

_WORDS = """
WITH RECURSIVE words AS (
    SELECT sentence_id, split, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token, unnest(tags) AS tag
    FROM tagged_sentences),
word_index AS (
    SELECT 1 + row_number() OVER (ORDER BY count(*) DESC, min([sentence_id, place])) AS token_id, token, count(*) AS n
    FROM words WHERE split = 'train' GROUP BY token),
tag_index AS (
    SELECT tag, count(*) AS n,
           row_number() OVER (ORDER BY min([sentence_id, place]))::INT - 1 AS by_appearance,
           row_number() OVER (ORDER BY count(*) DESC, min([sentence_id, place]))::INT - 1 AS by_frequency,
           row_number() OVER (ORDER BY tag)::INT - 1 AS by_name
    FROM words WHERE split = 'train' GROUP BY tag),
encodable AS (
    SELECT sentence_id, split FROM tagged_sentences
    WHERE sentence_id NOT IN (SELECT sentence_id FROM words ANTI JOIN tag_index USING (tag)))"""


def _special_token_id_sql(token: str) -> str:
    return f"(SELECT piece_id FROM word_pieces WHERE piece = '[{token}]')"


_PIECES = f"""{_WORDS},
forms AS (SELECT DISTINCT lower(token) AS form FROM words),
spans AS (
    SELECT form, start, unnest(range(1, length(form) - start + 2)) AS size
    FROM (SELECT form, unnest(range(1, length(form) + 1)) AS start FROM forms WHERE length(form) <= 100)),
longest AS MATERIALIZED (
    SELECT form, start, max(size) AS size, arg_max(piece_id, size) AS piece_id
    FROM spans JOIN word_pieces ON piece = if(start > 1, '##', '') || substring(form, start, size) GROUP BY ALL),
walk(form, start, ids) AS (
    SELECT form, 1::BIGINT, []::BIGINT[] FROM forms
    UNION ALL SELECT form, start + size, list_append(ids, piece_id) FROM walk JOIN longest USING (form, start)),
pieces AS (
    SELECT sentence_id, split, token, tag, piece_id,
           row_number() OVER (PARTITION BY sentence_id ORDER BY place, part)::INT AS pos
    FROM (SELECT *, unnest(cut) AS piece_id, generate_subscripts(cut, 1) AS part
          FROM (SELECT words.*, coalesce(ids, [{_special_token_id_sql("UNK")}]) AS cut
                FROM words LEFT JOIN walk ON form = lower(token) AND start > length(form)))
    QUALIFY pos <= 62)"""

TAGGED_TEXT = """
SELECT sentence_id, split,
       coalesce(array_to_string(list_transform(tokens, lambda t, i: t || '/' || tags[i]), ' '), '') AS tagged
FROM tagged_sentences"""

WORD_INDEX = f"{_WORDS} SELECT * FROM word_index UNION ALL VALUES (0, '<PAD>', 0), (1, '<UNK>', 0)"

TAG_INDEXES = f"{_WORDS} SELECT * FROM tag_index"

TAG_DISTRIBUTION = f"""{_WORDS}
SELECT split, tag, count(*) AS n,
       row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, min([sentence_id, place]))::INT AS rank
FROM words GROUP BY split, tag"""

ORDERED_BATCHES = """
SELECT sentence_id, split, place // 16 AS batch_id, (place % 16)::INT AS slot
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY sentence_id) - 1 AS place
      FROM tagged_sentences WHERE split IN ('valid', 'test') AND len(tokens) > 0)"""

WORD_ENCODED_SENTENCES = f"""{_WORDS}
SELECT sentence_id, split,
       list_resize(list(coalesce(token_id, 1) ORDER BY place), 64, 0) AS input_ids,
       list_resize(list(by_frequency ORDER BY place), 64, -100) AS label_ids
FROM encodable JOIN words USING (sentence_id, split) JOIN tag_index USING (tag) LEFT JOIN word_index USING (token)
GROUP BY sentence_id, split"""

SUBWORD_ENCODED_SENTENCES = f"""{_PIECES},
gathered AS (
    SELECT sentence_id, list(piece_id ORDER BY pos) AS ids, list(by_appearance ORDER BY pos) AS labels, list(1) AS ones
    FROM pieces JOIN tag_index USING (tag) GROUP BY sentence_id)
SELECT sentence_id, split,
       list_resize(list_concat([{_special_token_id_sql("CLS")}], ids, [{_special_token_id_sql("SEP")}]), 64, {_special_token_id_sql("PAD")}) AS input_ids,
       list_resize(list_concat([1, 1], ones), 64, 0) AS attention_mask,
       list_resize(list_concat([-100], labels), 64, -100) AS label_ids
FROM encodable LEFT JOIN gathered USING (sentence_id)"""

SUBWORD_TAG_PREDICTIONS = f"""{_PIECES},
verdicts AS (
    SELECT piece_id, first(class_name ORDER BY bias + list_dot_product(weights, vector) DESC, class_no) AS pred_tag
    FROM word_pieces JOIN head_weights ON model = 'tagger' GROUP BY piece_id)
SELECT sentence_id, pos, token, tag AS true_tag, pred_tag FROM pieces JOIN verdicts USING (piece_id)
WHERE split = 'test'"""

_TEST_PIECE_PREDICTIONS = f"(SELECT 'tagger' AS model, true_tag AS label, pred_tag AS pred FROM ({SUBWORD_TAG_PREDICTIONS}))"

SUBWORD_TAG_REPORT = f"""
SELECT class AS tag, support, predicted, "precision", recall, f1
FROM {class_metrics_sql(_TEST_PIECE_PREDICTIONS)}"""

_DECODED = f"""{_PIECES},
positions AS (
    SELECT 'subword' AS model, sentence_id, split, pos, token, tag FROM pieces
    UNION ALL SELECT 'word', sentence_id, split, (place - 1)::INT, token, tag FROM words WHERE place <= 64)
SELECT model, split, sentence_id, pos, token, tag AS true_tag, class_name AS pred_tag
FROM (SELECT DISTINCT * FROM tagger_outputs) JOIN positions USING (model, sentence_id)
LEFT JOIN (SELECT class_no, class_name FROM head_weights WHERE model = 'tagger') ON class_no = pred_ids[pos + 1]"""

DECODED_TAG_PREDICTIONS = f"SELECT * EXCLUDE (split) FROM ({_DECODED})"

LOGGED_TAGGER_METRICS = f"""
WITH decoded AS MATERIALIZED ({_DECODED}),
per_tag AS (
    SELECT model, split, tag, count(*) FILTER (true_tag = pred_tag) AS hits,
           count(*) FILTER (true_tag = tag) AS support, count(*) FILTER (pred_tag = tag) AS predicted
    FROM (SELECT *, unnest(list_distinct([true_tag, pred_tag])) AS tag FROM decoded WHERE pred_tag IS NOT NULL)
    GROUP BY ALL),
missing AS (SELECT model, split, count(*) - count(pred_tag) AS undecoded FROM decoded GROUP BY ALL)
SELECT model, split, sum(support)::BIGINT AS n, undecoded, sum(hits) / sum(support) AS accuracy,
       avg(if(predicted > 0, hits / predicted, 0)) AS "precision", avg(if(support > 0, hits / support, 0)) AS recall
FROM per_tag JOIN missing USING (model, split) GROUP BY ALL"""
