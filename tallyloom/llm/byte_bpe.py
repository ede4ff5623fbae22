"""Byte-level BPE encoding and decoding for DataFrames."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.frames import map_texts, expand_struct
from tallyloom.llm.pre_tokens import spaced_words
from tallyloom.llm.texts import pack_binary, lengths_to_offsets, raw_bytes
from tallyloom.llm.transducer import MergeTransducer, Utf8StreamDecoder, compile_merges
from tallyloom.runtime.parallel import repartition_small_scan

# GPT-2-style pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DECODE_CHUNK_TOKENS = 4096
# For each multi-byte UTF-8 length, a placeholder character that is not a letter, digit or whitespace.
SYMBOL_BY_UTF8_LENGTH = {
    2: "\N{SECTION SIGN}",
    3: "\N{BULLET}",
    4: "\N{MUSICAL SYMBOL G CLEF}",
}


def encode_documents(
    docs: DataFrame,
    ranks_file: str,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, without special tokens and without a shuffle.

    ``ranks_file`` is a local file of base64 tokens and their ranks. If ``packed``, the ids are a single binary value
    of little-endian 32-bit integers, the format used by training shards. ``round_trip`` also adds ``decoded``, the
    text decoded from the ids.

    Null or empty text yields no ids, and invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded independently,
    so duplicate rows and empty input are supported.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_file)
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    if round_trip:
        fields["decoded"] = "string"

    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_cached_codec(vocabulary)
        ids = codec.encode(texts)
        output_ids = (
            pack_binary(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())
            if packed
            else ids
        )
        columns = [
            output_ids,
            ids.value_lengths().cast(pa.int64()),
            *([codec.decode(ids)] if round_trip else []),
        ]
        return pa.StructArray.from_arrays(columns, list(fields))

    return_type = ", ".join(map(" ".join, fields.items()))
    return expand_struct(
        repartition_small_scan(docs),
        map_texts(encode, return_type, F.make_valid_utf8(text)),
    )


def decode_documents(
    docs: DataFrame, ranks_file: str, ids: str = "token_ids", name: str = "text"
) -> DataFrame:
    """Decode the packed or array column ``ids`` into column ``name``. Null ids yield empty text; unknown ids raise.

    Invalid UTF-8 bytes, such as those from a sequence truncated mid-character, are replaced with U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        if not pa.types.is_list(rows.type):
            data, offsets = raw_bytes(rows)
            rows = pa.ListArray.from_arrays(offsets // 4, data.view("<u4"))
        return _get_cached_codec(vocabulary).decode(rows)

    return docs.withColumn(name, decode(ids))


def read_ranks(ranks_file: str) -> list[bytes]:
    """Read a ranks file into a list of tokens indexed by rank."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


class ByteBpeCodec:
    """Encodes and decodes batches of rows with a single vocabulary."""

    def __init__(self, tokens: Sequence[bytes], parts: Sequence):
        self._tokens = pa.array(tokens, pa.binary())
        self._parts = parts

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._tokens.to_pylist(), self._parts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The transducer processes each distinct word in the batch once."""
        words, offsets = spaced_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.view(pa.string())
        data, word_offsets = raw_bytes(distinct_words)
        token_offsets = lengths_to_offsets(
            self._transducer.cut(
                pack_binary(data, lengths_to_offsets(_piece_lengths(distinct_words)))
            )
        )
        ids = pc.index_in(pack_binary(data, token_offsets), self._tokens)
        ids_by_distinct_word = pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )
        ids_by_word = ids_by_distinct_word.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""

        def decode_row(ids: pa.Array) -> str:
            return "".join(
                self.stream(
                    ids[i : i + DECODE_CHUNK_TOKENS]
                    for i in range(0, len(ids), DECODE_CHUNK_TOKENS)
                )
            )

        return pa.array(
            [decode_row(row.values) if row.is_valid else "" for row in rows],
            pa.string(),
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of token ids incrementally, yielding the characters completed by each chunk."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(self._tokens.take(ids).buffers()[2].to_pybytes())
        yield decoder.finish()


def _piece_lengths(words: pa.Array) -> np.ndarray:
    """Return the byte length of each split-pattern match, flattened across words.

    The ``regex`` package adopts new Unicode versions before tokenizers and Arrow do. Letters and digits that Arrow
    does not support yet are therefore split as symbols, which is how tokenizers treat them.
    """
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(set("".join(word_list)))), pa.string()
    )
    if unknown_chars := alnum_chars.filter(
        pc.invert(pc.utf8_is_printable(alnum_chars))
    ).to_pylist():
        replacements = {
            ord(char): SYMBOL_BY_UTF8_LENGTH[len(char.encode())]
            for char in unknown_chars
        }
        word_list = [word.translate(replacements) for word in word_list]
    pieces = chain.from_iterable(map(regex.compile(SPLIT_PATTERN).findall, word_list))
    return pc.binary_length(pa.array(pieces, pa.string())).to_numpy()


def _broadcast_vocabulary(spark: SparkSession, ranks_file: str) -> Broadcast:
    tokens = read_ranks(ranks_file)
    return spark.sparkContext.broadcast(
        {"tokens": tokens, "parts": compile_merges(tokens)}
    )


def _get_cached_codec(vocabulary: Broadcast) -> ByteBpeCodec:
    """Return the codec, cached on the broadcast value so a worker reuses its determinised states across tasks."""
    cache = vocabulary.value
    if "codec" not in cache:
        cache["codec"] = ByteBpeCodec(cache["tokens"], cache["parts"])
    return cache["codec"]
