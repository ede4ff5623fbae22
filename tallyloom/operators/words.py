"""Corpus statistics: word counts and line-level word co-occurrence."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.reuse import bind, evaluate_once
from tallyloom.functions.text import tokenize_on_spaces, tokenize_words
from tallyloom.operators.joins import FIELD_BYTES, ROW_BYTES
from tallyloom.operators.ranking import most_common
from tallyloom.operators.vocabulary import token_counts
from tallyloom.runtime.parallel import get_expansion_partitions, repartition_small_scan
from tallyloom.runtime.settings import get_broadcast_budget, get_tile_size
from tallyloom.runtime.small import collect_bounded
from tallyloom.runtime.storage import materialize, materialize_with_totals

# Below this share the candidate list could be too large to send to every task, so all pairs are counted.
MIN_PRUNING_SHARE = 1e-4
# Limits on the number of dictionary entries and bytes per word. They keep the dictionary under 8 MB for any corpus.
WORD_CODES = 2**16
DICTIONARY_ENTRY_BYTES = 64


def word_count(
    df: DataFrame, text_col: str, by: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Count space-separated words, returning ``word, n`` overall or for each ``by`` group."""
    words_df = df.select(
        *by, F.explode(tokenize_on_spaces(text_col, keep_empty)).alias("word")
    )
    return words_df.groupBy(*by, "word").agg(F.count("*").alias("n"))


def explode_word_pairs(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``keep_cols`` and ``word1 <= word2`` for each pair of word positions in a line."""
    pairs_df = _explode_item_pairs(
        df.select(*keep_cols, text_col),
        text_col,
        F.sort_array(tokenize_words(text_col)),
        with_self=False,
    )
    return pairs_df.withColumnsRenamed({"first": "word1", "second": "word2"})


def word_cooccurrence(
    df: DataFrame, text_col: str, keep_empty: bool = False, compact: bool = False
) -> DataFrame:
    """Return ``word1 <= word2, n``, where ``n`` counts the same-line position pairs containing those words.

    Position pairs are never enumerated. Each line is first reduced to term counts; words occurring x and y
    times contribute x * y to their pair, and a word contributes x(x - 1)/2 to its self-pair.

    ``compact`` reduces shuffle size without changing the result. It runs an eager pass to find the frequent
    words and dictionary-encodes them for the shuffle.
    """
    dictionary_df = (
        _build_word_dictionary(df, tokenize_words(text_col, keep_empty))
        if compact
        else None
    )
    return _count_pairs(df, text_col, _term_counts(text_col, keep_empty), dictionary_df)


def top_partners(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return ``word, rank, partner, n`` for each word's top ``k`` co-occurring words, excluding itself."""
    directed_df = pairs_df.filter("word1 != word2").selectExpr(
        "stack(2, word1, word2, word2, word1) AS (word, partner)", "n"
    )
    return most_common(directed_df, "partner", k, ["word"]).select(
        "word", "rank", "partner", "n"
    )


def frequent_pairs(df: DataFrame, text_col: str, min_share: float) -> DataFrame:
    """Return the rows of :func:`word_cooccurrence` that account for at least ``min_share`` of all pairs.

    A first pass computes, per word, an upper bound on the count of any pair containing it. The bounds sum to at
    most twice the total pair count, so at most 2 / ``min_share`` words can appear in a frequent pair. Pairing
    only those candidates prunes the long tail of rare pairs while keeping the counts exact.
    """
    terms = _term_counts(text_col)
    bounds_df, totals = materialize_with_totals(
        repartition_small_scan(df.select(text_col))
        .select(evaluate_once(terms).alias("items"))
        .selectExpr(
            "items",
            "aggregate(items.n, 0L, (total, n) -> total + n) - 1 AS others",
            "array_max(items.n) AS most",
        )
        .selectExpr("others", "most", "inline(items)")
        .groupBy("word")
        .agg(
            F.expr("sum(n * others) AS ends"),
            F.expr("sum(n * least(most, others)) AS bound"),
        ),
        ends=F.sum("ends"),
    )
    min_count = max(1, math.ceil(Fraction(str(min_share)) * (totals["ends"] or 0) / 2))
    if min_share >= MIN_PRUNING_SHARE:
        candidates_df = bounds_df.filter(F.col("bound") >= min_count).select("word")
        words = collect_bounded(
            candidates_df, math.ceil(2 / min_share), "candidate words"
        )["word"].to_pylist()
        terms = F.filter(terms, lambda term: term["word"].isin(words))
    return _count_pairs(df, text_col, terms).filter(F.col("n") >= min_count)


def _term_counts(text_col: str, keep_empty: bool = False) -> Column:
    """Return a line's term counts as an array of ``word, n`` structs, sorted by word."""
    return bind(F.sort_array(tokenize_words(text_col, keep_empty)), _run_length_encode)


def _run_length_encode(words: Column) -> Column:
    """Run-length encode a sorted word array, using the end index of each run."""
    run_ends = F.array_compact(
        F.transform(
            words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i + 1)), i)
        )
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
            return F.struct(F.get(words, end).alias("word"), length.alias("n"))

        return F.transform(run_ends, encode_run)

    return bind(run_ends, encode_runs)


def _count_pairs(
    df: DataFrame, text_col: str, terms: Column, dictionary_df: DataFrame | None = None
) -> DataFrame:
    count_expr = "IF(first.word = second.word, 1L * first.n * (first.n - 1) DIV 2, 1L * first.n * second.n)"
    pairs_df = (
        _explode_item_pairs(df.select(text_col), text_col, terms, with_self=True)
        .selectExpr("first.word AS word1", "second.word AS word2", f"{count_expr} AS n")
        .filter("n > 0")
    )
    if dictionary_df is None:
        return pairs_df.groupBy("word1", "word2").agg(F.sum("n").alias("n"))
    return _sum_encoded_pairs(pairs_df, dictionary_df)


def _word_code(spark: SparkSession, word_col: str) -> Column:
    """Hash a word to a one-based dictionary code. The session's broadcast budget caps the number of codes."""
    max_entries = get_broadcast_budget(spark) // (
        ROW_BYTES + 2 * FIELD_BYTES + DICTIONARY_ENTRY_BYTES
    )
    return 1 + F.pmod(F.hash(word_col), F.lit(max(1, min(WORD_CODES, max_entries))))


def _build_word_dictionary(df: DataFrame, words: Column) -> DataFrame:
    """Build a ``code, token`` dictionary, resolving hash collisions by keeping the most frequent word."""
    counts_df = token_counts(df, words).filter(
        F.octet_length("token") <= DICTIONARY_ENTRY_BYTES
    )
    hashed_df = counts_df.withColumn("code", _word_code(df.sparkSession, "token"))
    return materialize(
        most_common(hashed_df, "token", 1, ["code"]).select("code", "token")
    )


def _sum_encoded_pairs(pairs_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Sum ``n`` per pair, encoding the words in ``dictionary_df`` for the shuffle.

    Other words get code 0 and are shuffled as strings. Words never contain spaces, so two unencoded words can
    share one space-delimited column.
    """
    dict1_df, dict2_df = (
        F.broadcast(dictionary_df.toDF(f"code{side}", f"common{side}"))
        for side in (1, 2)
    )

    def join_dictionary(df: DataFrame) -> DataFrame:
        return df.join(dict1_df, "code1", "left").join(dict2_df, "code2", "left")

    hashed_df = pairs_df.withColumns(
        {
            f"code{side}": _word_code(pairs_df.sparkSession, f"word{side}")
            for side in (1, 2)
        }
    )
    encoded_df = join_dictionary(hashed_df).selectExpr(
        "IF(word1 = common1, code1, 0) AS code1",
        "IF(word2 = common2, code2, 0) AS code2",
        "concat_ws(' ', nullif(word1, common1), nullif(word2, common2)) AS others",
        "n",
    )
    counts_df = encoded_df.groupBy("others", "code1", "code2").agg(
        F.sum("n").alias("n")
    )
    return join_dictionary(counts_df).selectExpr(
        "coalesce(common1, substring_index(others, ' ', 1)) AS word1",
        "coalesce(common2, substring_index(others, ' ', -1)) AS word2",
        "n",
    )


def _explode_item_pairs(
    lines_df: DataFrame, text_col: str, items: Column, with_self: bool
) -> DataFrame:
    """Replace ``text_col`` with ``first, second`` rows pairing each element of ``items`` with every later element.

    Lines too short for their word count to exceed the tile size are exploded directly. Longer lines are split into
    blocks, and the block pairs are repartitioned across all tasks before being exploded. This keeps row size from
    growing quadratically with line length and prevents very long lines from causing straggler tasks.
    """
    tile_size = get_tile_size(lines_df.sparkSession)
    keep_cols = lines_df.drop(text_col).columns
    is_short = F.octet_length(text_col) <= 2 * tile_size
    short_df = repartition_small_scan(lines_df.filter(is_short)).select(
        *keep_cols, evaluate_once(items).alias("block")
    )
    tiles_df = (
        lines_df.filter(~is_short)
        .select(*keep_cols, evaluate_once(items).alias("items"))
        .filter("size(items) > 0")
        .selectExpr("*", f"explode(sequence(1, size(items), {tile_size})) AS start")
        .selectExpr(
            "*", f"explode(sequence(start, size(items), {tile_size})) AS other_start"
        )
        .select(
            *keep_cols,
            F.expr(f"slice(items, start, {tile_size}) AS block"),
            F.expr(
                f"IF(other_start > start, slice(items, other_start, {tile_size}), NULL) AS other_block"
            ),
        )
        .repartition(get_expansion_partitions(lines_df))
    )
    tail_expr = f"slice(block, place + {1 if with_self else 2}, size(block))"
    return (
        short_df.unionByName(tiles_df, allowMissingColumns=True)
        .selectExpr("*", "posexplode_outer(block) AS (place, first)")
        .select(
            *keep_cols,
            "first",
            F.expr(f"explode(coalesce(other_block, {tail_expr})) AS second"),
        )
    )
