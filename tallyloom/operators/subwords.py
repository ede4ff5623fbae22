"""Subword encoding of token arrays with a supplied WordPiece vocabulary."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.batches import apply_in_batches
from tallyloom.functions.reuse import evaluate_once
from tallyloom.functions.sequences import align_labels, attention_mask, pad_sequence
from tallyloom.runtime.small import collect_bounded

# WordPiece special tokens, and the prefix for subwords that continue a word.
PAD = "[PAD]"
UNK = "[UNK]"
CLS = "[CLS]"
SEP = "[SEP]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100
# A subword vocabulary is part of a model and does not grow with the corpus.
MAX_PIECES = 1_000_000
WORD_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary mapping each subword to its id."""

    ids: dict[str, int]

    @classmethod
    def load(cls, vocab_df: DataFrame) -> "WordPieces":
        """Load a vocabulary from a ``piece, piece_id`` DataFrame, which must contain the four special tokens."""
        columns = collect_bounded(
            vocab_df.select("piece", "piece_id"), MAX_PIECES, "subword pieces"
        ).to_pydict()
        ids = dict(zip(columns["piece"], columns["piece_id"], strict=True))
        if missing := {PAD, UNK, CLS, SEP} - ids.keys():
            raise ValueError(
                f"the subword vocabulary lacks {', '.join(sorted(missing))}"
            )
        return cls(ids)

    def cut(self, tokens_col: Column | str) -> Column:
        """Lowercase and tokenize an array of words into a struct of ``piece_id`` and ``word`` (word index) arrays."""
        ids = self.ids
        words = F.transform(tokens_col, lambda token: F.lower(token))
        return apply_in_batches(
            lambda: _make_subword_tokenizer(ids),
            "piece_id array<bigint>, word array<int>",
            4096,
            words,
        )


def word_ids(subwords: Column, max_length: int) -> Column:
    """Map each position of an encoded sentence to its word index, or to null for special tokens and padding."""
    return pad_sequence(
        F.array_prepend(F.slice(subwords["word"], 1, max_length - 2), None),
        max_length,
        None,
    )


def subword_encode(
    df: DataFrame, tokens_col: str, labels_col: str, vocab: WordPieces, max_length: int
) -> DataFrame:
    """Add ``input_ids``, ``attention_mask``, ``word_ids`` and ``label_ids``, each with ``max_length`` entries.

    The ids are [CLS], the subwords truncated to fit, [SEP] and padding. Each subword inherits its word's label.
    """
    ids = F.concat(
        F.lit([vocab.ids[CLS]]),
        F.slice("_cut.piece_id", 1, max_length - 2),
        F.lit([vocab.ids[SEP]]),
    )
    word_indices = word_ids(F.col("_cut"), max_length)
    encoded_cols = {
        "input_ids": pad_sequence(ids, max_length, vocab.ids[PAD]),
        "attention_mask": attention_mask(ids, max_length),
        "word_ids": word_indices,
        "label_ids": align_labels(word_indices, labels_col),
    }
    return (
        df.withColumn("_cut", evaluate_once(vocab.cut(tokens_col)))
        .withColumns(encoded_cols)
        .drop("_cut")
    )


def explode_subwords(
    sentences: DataFrame, vocab: WordPieces, max_length: int
) -> DataFrame:
    """Explode ``tokens, tags`` into one ``pos, piece_id, token, tag`` row per subword kept by :func:`subword_encode`.

    ``pos`` is the subword's index in the encoded sentence, with [CLS] at index 0.
    """
    truncated_subwords = F.slice(
        F.arrays_zip("_cut.piece_id", "_cut.word"), 1, max_length - 2
    )
    return (
        sentences.withColumn("_cut", evaluate_once(vocab.cut("tokens")))
        .select("*", F.posexplode(truncated_subwords).alias("_place", "_piece"))
        .select(
            *sentences.drop("tokens", "tags").columns,
            F.expr("_place + 1 AS pos"),
            "_piece.piece_id",
            F.expr("tokens[_piece.word] AS token"),
            F.expr("tags[_piece.word] AS tag"),
        )
    )


def _make_subword_tokenizer(
    ids: dict[str, int],
) -> Callable[[pa.ListArray], pa.StructArray]:
    """Build a tokenizer that splits each distinct word once in Python; Arrow copies the result to every occurrence."""

    @lru_cache(WORD_CACHE_SIZE)
    def tokenize_word(word: str) -> list[int]:
        piece_ids, prefix = [], ""
        while 0 < len(word) <= MAX_WORD_LENGTH:
            match_length = next(
                (end for end in range(len(word), 0, -1) if prefix + word[:end] in ids),
                0,
            )
            if not match_length:
                break
            piece_ids.append(ids[prefix + word[:match_length]])
            word, prefix = word[match_length:], CONTINUATION_PREFIX
        return [ids[UNK]] if word else piece_ids

    def tokenize_sentences(sentences: pa.ListArray) -> pa.StructArray:
        words = sentences.flatten().fill_null("").dictionary_encode()
        distinct_encodings = pa.array(
            [tokenize_word(word) for word in words.dictionary.to_pylist()],
            pa.list_(pa.int64()),
        )
        encodings = distinct_encodings.take(words.indices)
        word_counts = sentences.value_lengths().fill_null(0).to_numpy()
        sentence_offsets = np.concatenate([[0], np.cumsum(word_counts)])
        word_positions = np.arange(len(words)) - np.repeat(
            sentence_offsets[:-1], word_counts
        )
        word_indices = word_positions[
            pc.list_parent_indices(encodings).to_numpy()
        ].astype(np.int32)
        subword_offsets = encodings.offsets.take(sentence_offsets)
        fields = [
            pa.ListArray.from_arrays(subword_offsets, values)
            for values in (encodings.flatten(), word_indices)
        ]
        return pa.StructArray.from_arrays(fields, ["piece_id", "word"])

    return tokenize_sentences
