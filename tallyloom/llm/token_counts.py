"""Exact token counts, computed by tokenizing only the distinct pre-tokens instead of the full corpus."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyloom.functions.batches import apply_in_batches
from tallyloom.llm import pre_tokens
from tallyloom.llm.frames import store, text_or_empty
from tallyloom.llm.keyed_sums import (
    KeyTable,
    KeyExtractor,
    count_keys,
    sum_per_document,
)
from tallyloom.llm.texts import BATCH_BYTES, segment_sums

PRE_TOKENS_PER_CALL = 4096
# Sample texts whose token counts are used to detect how a tokenizer handles whitespace.
PROBE_TEXTS = [
    "",
    " ",
    "of the",
    " in  a   row ",
    "one.\n\nTwo;\r\n\tthree \n four",
    "it 's 1 2 \xa0 é\u3000 x\n",
]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``n_bytes`` and ``n_tokens`` for every row, matching the tokenizer library's own counts.

    Token counts are computed once per distinct pre-token, joined to each document's pre-token frequencies and
    summed, so per-document token IDs are never materialized. ``tokenizer_file`` is a local Hugging Face tokenizers
    ``.json`` file or a SentencePiece ``.model``. Tokenizers whose tokens cross word boundaries are rejected.
    No special tokens, truncation or padding are applied.

    Null or empty texts have zero bytes and zero tokens. Rows with null or duplicate keys are counted
    independently, and empty input gives an empty result.
    """
    counter_cls = (
        _SentencePieceCounter
        if str(tokenizer_file).endswith(".model")
        else _JsonCounter
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    key_extractor = _select_key_extractor(counter_cls(tokenizer_broadcast.value))

    def load_counter() -> Callable[[pa.Array], pa.Array]:
        return partial(_count_pieces, counter_cls(tokenizer_broadcast.value))

    n_tokens = apply_in_batches(load_counter, "bigint", PRE_TOKENS_PER_CALL, "key")
    lookup_table = KeyTable(
        key_extractor,
        store(count_keys(docs, text, key_extractor).withColumn("n_tokens", n_tokens)),
    )
    n_bytes = F.octet_length(text_or_empty(text)).cast("bigint").alias("n_bytes")
    return sum_per_document(docs, text, [lookup_table], [key, n_bytes])


class _JsonCounter:
    """Counts tokens with the Hugging Face tokenizers library."""

    splits = (pre_tokens.bare_words, pre_tokens.spaced_words)

    def __init__(self, tokenizer_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def in_text(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    in_pre_token = in_text


class _SentencePieceCounter:
    """Counts tokens with SentencePiece."""

    splits = (pre_tokens.prefixed_words,)

    def __init__(self, tokenizer_bytes: bytes):
        self._processor = SentencePieceProcessor(model_proto=tokenizer_bytes)

    def in_text(self, text: str) -> int:
        return len(self._processor.encode(text))

    def in_pre_token(self, text: str) -> int:
        # Prepend a dummy word so SentencePiece does not add a second leading space to the pre-token.
        return self.in_text("a" + text) - self.in_text("a")


def _select_key_extractor(
    counter: _JsonCounter | _SentencePieceCounter,
) -> KeyExtractor:
    """Select a pre-tokenizer whose per-pre-token counts sum to the full token count of every probe text."""
    expected_counts = [counter.in_text(probe) for probe in PROBE_TEXTS]
    for split_fn in counter.splits:
        parts, offsets = split_fn(pa.array(PROBE_TEXTS))
        if (
            segment_sums(_count_pieces(counter, parts).to_numpy(), offsets).tolist()
            == expected_counts
        ):
            return KeyExtractor(split_fn, "binary", 2 * BATCH_BYTES)
    raise ValueError("this tokenizer does not treat the words of a text separately")


def _count_pieces(
    counter: _JsonCounter | _SentencePieceCounter, parts: pa.Array
) -> pa.Array:
    return pa.array(
        [
            counter.in_pre_token(part.decode(errors="replace"))
            for part in parts.to_pylist()
        ],
        pa.int64(),
    )
