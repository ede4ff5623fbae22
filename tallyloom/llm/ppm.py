"""Document scoring with count-based language models trained on the corpus itself.

The main model is prediction by partial matching with escape method C and exclusion (Cleary and Witten, 1984;
Moffat, 1990). Its context trie is a table with one row per edge, so it is never pruned and need not fit on one
machine. A model is a table of log probabilities by key, and a document's score is the sum over its keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.frames import store, materialize_with_metrics
from tallyloom.llm.keyed_sums import (
    KeyTable,
    KeyExtractor,
    count_keys,
    sum_per_document,
)
from tallyloom.llm.texts import BATCH_BYTES, WordBatch, raw_bytes
from tallyloom.operators.joins import Sized, lookup_join
from tallyloom.runtime.storage import release

# The alphabet is the 256 byte values plus a boundary symbol marking the start and end of a text.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
# An n-gram (a context and its next symbol) is bit-packed after a leading 1 bit, with the last symbol in the low bits.
SYMBOL_BITS = 9
MAX_ORDER = 5
# Cannot collide with a real word, since A-Z are lower-cased.
END_TOKEN = "END"


def score_documents(
    docs: DataFrame,
    models: list[KeyTable],
    keep_cols: list[Column | str],
    text: str = "text",
) -> DataFrame:
    """Return ``keep_cols`` and each model's totals for every row. The ``models`` must have been fitted to ``docs``.

    Null or empty text is scored as just the end marker. Duplicate rows are counted and scored separately,
    regardless of their keys. Empty input returns an empty result.
    """
    return sum_per_document(docs, text, models, keep_cols)


def fit_ppm(
    docs: DataFrame, is_training: Column, order: int = 4, text: str = "text"
) -> KeyTable:
    """Fit a PPM model whose total ``score`` is the log10 probability of a text's bytes and end marker.

    A-Z are lower-cased. The model trains on rows where ``is_training`` is true, but covers every n-gram in ``docs``.
    Each symbol is looked up in its context of ``order`` symbols, backing off to shorter ones. A context seen t times
    with d distinct successors escapes with probability d / (t + d), and its successors are then excluded from the
    shorter context. Beyond the empty context, or with no training data, all remaining symbols are equally likely.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    extractor = KeyExtractor(partial(_extract_ngrams, order=order), "bigint")
    ngrams = store(count_keys(docs, text, extractor, is_training))
    suffixes = F.explode(
        F.array(*(_suffix(F.col("key"), length) for length in range(1, order + 2)))
    ).alias("gram")
    counts = (
        ngrams.select(suffixes, "n_marked")
        .groupBy("gram")
        .agg(F.sum("n_marked").alias("count"))
    )
    trie, metrics = materialize_with_metrics(
        _edge_costs(counts, order), edges=F.count("*")
    )

    # N-grams seen in training match in the longest context; unseen ones are looked up at every context length.
    seen = (
        ngrams.filter("n_marked > 0")
        .join(trie, F.col("key") == F.col("gram"))
        .select("key", "n", "step")
    )
    backoffs = ngrams.filter("n_marked = 0").select("key", "n", suffixes)
    escape_score = F.sum(F.when(~F.col("seen"), F.col("step")))
    longest_match_score = F.max_by("step", F.when(F.col("seen"), F.col("gram")))
    unseen = lookup_join(
        backoffs, Sized.at_most(trie, metrics["edges"]), "gram"
    ).groupBy("key", "n")
    scores = store(
        seen.union(unseen.agg(escape_score + F.zeroifnull(longest_match_score))).toDF(
            "key", "n", "score"
        )
    )
    release(ngrams, trie)
    return KeyTable(extractor, scores)


def fit_unigrams(
    docs: DataFrame, is_training: Column, text: str = "text"
) -> tuple[KeyTable, int]:
    """Fit a unigram baseline with add-one smoothing and return it with the training token count.

    A text's tokens are its words, with A-Z lower-cased, plus an end token. The model's totals are ``n_tokens``,
    ``n_known`` (tokens seen in training) and ``base_score`` (a log10 probability).
    """
    extractor = KeyExtractor(_tokenize_with_end_token, "binary", 2 * BATCH_BYTES)
    is_known = F.col("n_marked") > 0
    word_counts, metrics = materialize_with_metrics(
        count_keys(docs, text, extractor, is_training),
        tokens=F.sum("n_marked"),
        distinct=F.count_if(is_known),
    )
    train_tokens = metrics["tokens"] or 0
    table = word_counts.select(
        "key",
        "n",
        F.lit(1).cast("bigint").alias("n_tokens"),
        is_known.cast("bigint").alias("n_known"),
        F.log10(
            (F.col("n_marked") + 1) / (train_tokens + metrics["distinct"] + 1)
        ).alias("base_score"),
    )
    return KeyTable(extractor, table), train_tokens


def _edge_costs(counts: DataFrame, order: int) -> DataFrame:
    """Return a ``seen`` flag and a log10 probability term ``step`` for n-grams of every length.

    For a seen n-gram, the step is its probability given its context. Otherwise it is the context's escape
    probability times the renormalization factor from excluding the context's successors in the next shorter one.
    A context has at most 257 n-grams, and an n-gram at most 257 extensions, so these groups cannot cause skew.
    """
    context_window = Window.partitionBy(F.shiftright("gram", SYMBOL_BITS))
    is_seen = F.col("count") > 0
    successors = F.count_if(is_seen).over(context_window)
    edges = counts.withColumns(
        {
            "successors": successors,
            "mass": F.sum("count").over(context_window) + successors,
        }
    )

    backoff_ngram = F.lit(None).cast("bigint")
    for length in range(1, order + 1):
        is_longer = F.col("gram") >= 1 << SYMBOL_BITS * (length + 1)
        backoff_ngram = F.when(is_longer, _suffix(F.col("gram"), length)).otherwise(
            backoff_ngram
        )
    backoff_edges = edges.selectExpr(
        "gram AS shorter_gram", "count AS shorter_count", "mass AS shorter_mass"
    )
    joined = edges.withColumn("shorter_gram", backoff_ngram).join(
        backoff_edges, "shorter_gram", "left"
    )
    joined = joined.fillna({"shorter_count": 1, "shorter_mass": ALPHABET_SIZE})

    excluded_mass = F.sum(F.when(is_seen, F.col("shorter_count"))).over(context_window)
    exclusion_factor = F.try_divide(
        "shorter_mass", F.col("shorter_mass") - excluded_mass
    )
    escape_weight = F.coalesce(
        F.try_divide("successors", "mass") * exclusion_factor, F.lit(1.0)
    )
    uniform_factor = F.when(
        F.col("shorter_gram").isNull(), 1 / ALPHABET_SIZE
    ).otherwise(1.0)
    step = F.log10(
        F.when(is_seen, F.try_divide("count", "mass")).otherwise(
            escape_weight * uniform_factor
        )
    )
    return joined.select("gram", is_seen.alias("seen"), step.alias("step"))


def _suffix(ngram: Column, length: int) -> Column:
    """Return the packed n-gram of the last ``length`` symbols."""
    leading_bit = 1 << SYMBOL_BITS * length
    return ngram % leading_bit + leading_bit


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Extract a packed n-gram for each byte and each end of text, padding contexts with the boundary symbol."""
    data, offsets = raw_bytes(pc.ascii_lower(texts), "\n")
    symbols = data.astype(np.uint16)
    symbols[offsets[1:] - 1] = BOUNDARY_SYMBOL
    ngrams = symbols.astype(np.int64) + (1 << SYMBOL_BITS * (order + 1))
    for distance in range(1, order + 1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BOUNDARY_SYMBOL
        ngrams += np.left_shift(symbols, SYMBOL_BITS * distance, dtype=np.int64)
    return pa.array(ngrams), offsets


def _tokenize_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    end_token, separator = (pa.scalar(value, texts.type) for value in (END_TOKEN, " "))
    words = WordBatch(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end_token, separator)
    )
    return words.to_arrow(), words.offsets
