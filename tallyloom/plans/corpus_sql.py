"""DuckDB reference queries for :mod:`tallyloom.plans.corpus`."""

WORD_PATTERN = r"'[\pL\pN_]+'"
WORD_OR_PUNCTUATION_PATTERN = r"'[\pL\pN_]+|[^\pZ\t-\r\x{85}]'"


def clean_tokens(text_col: str) -> str:
    """Build a SQL expression that lowercases and tokenizes ``text_col``, removing punctuation and ``stopwords``."""
    return f"""list_filter(regexp_extract_all(lower({text_col}), {WORD_OR_PUNCTUATION_PATTERN}),
        lambda t: NOT regexp_full_match(t, '[[:punct:]]') AND NOT list_contains(stopwords, t))"""


STOPWORDS = (
    "(SELECT coalesce(list(piece), []) AS stopwords FROM word_pieces WHERE is_stop)"
)

WORD_COUNTS = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word"""

LINE_WORD_PAIRS = f"""
WITH positions AS (
    SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM (SELECT line_id, regexp_extract_all(lower(line), {WORD_PATTERN}) AS words FROM text_lines))
SELECT line_id, least(x.word, y.word) AS word1, greatest(x.word, y.word) AS word2
FROM positions x JOIN positions y USING (line_id) WHERE x.pos < y.pos"""

WORD_COOCCURRENCE = (
    f"SELECT word1, word2, count(*) AS n FROM ({LINE_WORD_PAIRS}) GROUP BY ALL"
)

TOP_WORD_PARTNERS = f"""
WITH pairs AS (FROM ({WORD_COOCCURRENCE}) WHERE word1 <> word2),
directed(word, partner, n) AS (FROM pairs UNION ALL SELECT word2, word1, n FROM pairs)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, partner)::INT AS rank, partner, n
FROM directed QUALIFY rank <= 5"""

FREQUENT_PAIRS = f"""
SELECT word1, word2, n AS est_n FROM ({WORD_COOCCURRENCE}) QUALIFY 2000 * n >= sum(n) OVER ()"""

LINE_TOKENS = f"""
SELECT line_id, regexp_extract_all(line, '[^ ]+') AS space_tokens,
       regexp_extract_all(lower(line), {WORD_PATTERN}) AS word_tokens,
       regexp_extract_all(lower(line), {WORD_OR_PUNCTUATION_PATTERN}) AS all_tokens,
       {clean_tokens("line")} AS clean_tokens
FROM text_lines, {STOPWORDS}"""

TOP_WORDS = r"""
WITH counts AS (
    SELECT lang, word, count(*) AS n
    FROM (SELECT coalesce(lang, 'unknown') AS lang, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word
          FROM documents)
    GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)::INT AS rank, word, n
FROM counts QUALIFY rank <= 100"""

TAGGED_CORPUS = f"""
WITH lexicon AS (
    SELECT token, first(tag ORDER BY n DESC, tag) AS tag
    FROM (SELECT token, tag, count(*) AS n
          FROM (SELECT unnest(tokens) AS token, unnest(tags) AS tag FROM tagged_sentences WHERE split = 'train')
          GROUP BY ALL)
    GROUP BY token),
positions AS (
    SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
    FROM (SELECT line_id, regexp_extract_all(line, {WORD_OR_PUNCTUATION_PATTERN}) AS tokens FROM text_lines))
SELECT line_id, list(token ORDER BY pos) AS tokens, list(coalesce(tag, 'NOUN') ORDER BY pos) AS tags
FROM positions LEFT JOIN lexicon USING (token) GROUP BY line_id"""

_RECORDS = """
WITH records AS MATERIALIZED (
    SELECT line FROM json_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END)"""

RECORD_TEXTS = f"{_RECORDS} SELECT line ->> '$.text' AS text FROM records"

TYPED_POSTS = f"""{_RECORDS}
SELECT try_cast(line ->> '$.id' AS BIGINT) AS id, try_cast(line ->> '$.score' AS DOUBLE) AS score,
       line ->> '$.text' AS text, line ->> '$.user.name' AS user_name,
       CASE WHEN json_type(line, '$.tags') = 'ARRAY' THEN line ->> '$.tags[*]' END AS tags
FROM records
WHERE (coalesce(json_type(line, '$.id'), 'NULL') = 'NULL'
       OR json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL)
  AND coalesce(json_type(line, '$.score'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(line, '$.user'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(line, '$.tags'), 'NULL') IN ('NULL', 'ARRAY')"""
