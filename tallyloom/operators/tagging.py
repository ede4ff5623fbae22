"""Tag a corpus at the token or subword level using a supplied tagger."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.batches import apply_in_batches
from tallyloom.functions.labels import label_name
from tallyloom.functions.reuse import evaluate_once
from tallyloom.functions.scores import predicted_class
from tallyloom.functions.text import tokenize_words_and_punctuation
from tallyloom.models.network import Model, Network
from tallyloom.operators.datasets import row_counts
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.metrics import explode_token_predictions
from tallyloom.operators.ranking import most_common
from tallyloom.operators.subwords import WordPieces, word_ids
from tallyloom.operators.vocabulary import encode_tokens

# A tagger takes a DataFrame with ``tokens`` and the name of its unique key column, and adds a ``tags`` array.
Tagger = Callable[[DataFrame, str], DataFrame]


def tag_corpus(
    lines_df: DataFrame, key_col: str, text_col: str, tagger: Tagger
) -> DataFrame:
    """Return ``key_col, tokens, tags`` for each line with at least one token, without lowercasing or truncation."""
    sentences_df = lines_df.select(
        key_col,
        evaluate_once(tokenize_words_and_punctuation(text_col, lowercase=False)).alias(
            "tokens"
        ),
    )
    return tagger(sentences_df.filter("size(tokens) > 0"), key_col)


def most_frequent_tagger(train_df: DataFrame, default_tag: str = "NOUN") -> Tagger:
    """Build a tagger that assigns each token its most frequent tag in ``train_df`` (``tokens, tags``).

    Ties are broken by code point order. Unseen tokens get ``default_tag``.
    """
    counts_df = row_counts(
        train_df.select(F.inline(F.arrays_zip("tokens", "tags"))), "tokens", "tags"
    )
    lexicon_df = most_common(counts_df, "tags", 1, ["tokens"]).select(
        "tokens", "tags", "n"
    )
    return lambda df, key_col: encode_tokens(
        df, key_col, "tokens", lexicon_df, "tags", default_tag
    )


def sentence_tagger(
    load_tagger: Callable[[], Callable[[list[str]], list[str]]],
) -> Tagger:
    """Build a tagger from a Python function that maps a sentence's tokens to tags, loaded once per task."""

    def load_batch_tagger() -> Callable[[pa.Array], pa.Array]:
        tag_sentence = load_tagger()
        return lambda batch: pa.array(
            [tag_sentence(tokens) for tokens in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return lambda df, _: df.withColumn(
        "tags", apply_in_batches(load_batch_tagger, "array<string>", 1024, "tokens")
    )


def network_tagger(network: Network) -> Tagger:
    """Build a tagger from a classifier trained on :func:`hash_token_features`. Needs no explode or shuffle."""
    num_features = network.sizes[0]
    features = F.transform(
        "tokens",
        lambda token, pos: hash_token_features(
            token, previous_token("tokens", pos), num_features
        ),
    )
    return lambda df, _: df.withColumn("tags", network.classes_of_each(features))


def previous_token(tokens_col: str, pos: Column) -> Column:
    """Return the token before ``pos``, or '' at the start of a sentence."""
    return F.coalesce(F.get(tokens_col, pos - 1), F.lit(""))


def hash_token_features(token: Column, prev_token: Column, num_features: int) -> Column:
    """Return hashed feature indices for a token, its suffixes, its word shape and the previous token.

    The token is hashed twice so that words that collide on one hash can still be distinguished by the other.
    """
    shape = [
        token.rlike(r"^\p{Lu}"),
        token.rlike(r"\d"),
        token.rlike(r"\p{L}"),
        prev_token == "",
    ]
    suffixes = [[F.lower(F.right(token, F.lit(length)))] for length in (2, 3)]
    hashes = (
        F.hash(F.lit(i), *cols)
        for i, cols in enumerate([[token], [token], *suffixes, shape, [prev_token]])
    )
    return F.array_distinct(
        F.array(*(F.pmod(value, F.lit(num_features)) for value in hashes))
    )


def tag_pieces(pieces_df: DataFrame, vocab_df: DataFrame, model: Model) -> DataFrame:
    """Look up ``piece`` and ``pred_tag`` by ``piece_id``, and rename ``tag`` to ``true_tag``.

    Predictions depend only on a piece's frozen ``vector``, so inference runs on the vocabulary, not the corpus.
    """
    pred_tag = label_name(predicted_class(model.scores("vector")), model.class_names)
    tagged_vocab_df = vocab_df.select("piece_id", "piece", pred_tag.alias("pred_tag"))
    return lookup_join(
        pieces_df.withColumnRenamed("tag", "true_tag"), tagged_vocab_df, "piece_id"
    )


def decode_predictions(
    encoded_df: DataFrame, keep_cols: Sequence[str], tag_names: Sequence[str]
) -> DataFrame:
    """Decode ``tokens``, ``tags`` and ``pred_ids`` into rows of ``keep_cols, pos, token, true_tag, pred_tag``.

    ``word_ids`` maps each position to a token index. Padding and special positions have no index and are
    dropped. ``pred_tag`` is null if the predicted id is missing or out of range.
    """
    return explode_token_predictions(
        encoded_df, "word_ids", "pred_ids", keep=[*keep_cols, "tokens", "tags"]
    ).select(
        *keep_cols,
        "pos",
        F.get("tokens", "label").alias("token"),
        F.get("tags", "label").alias("true_tag"),
        label_name("pred", tag_names).alias("pred_tag"),
    )


def decode_logged_predictions(
    log_df: DataFrame,
    sentences_df: DataFrame,
    tokenizer: WordPieces,
    tag_names: Sequence[str],
    max_length: int,
) -> DataFrame:
    """Deduplicate a log of ``model, sentence_id, pred_ids`` and decode it with :func:`decode_predictions`.

    The 'subword' model has one position per piece; all other models have one per token.
    """
    is_subword = F.col("model") == "subword"
    joined_df = log_df.distinct().join(sentences_df, "sentence_id")
    tokenized_df = joined_df.withColumn(
        "_cut", evaluate_once(tokenizer.cut(F.when(is_subword, F.col("tokens"))))
    )
    token_indices = F.transform(
        F.slice("tokens", 1, max_length), lambda token, pos: pos
    )
    encoded_df = tokenized_df.withColumn(
        "word_ids",
        F.when(is_subword, word_ids(F.col("_cut"), max_length)).otherwise(
            token_indices
        ),
    )
    return decode_predictions(encoded_df, ["model", "split", "sentence_id"], tag_names)
