"""Whitespace pre-tokenization: split texts into pre-tokens, whose boundaries no token crosses.

Each function takes a batch of texts and returns a flat binary array of pre-tokens and the per-text offsets into it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.texts import WordBatch, pack_binary, raw_bytes

# Non-ASCII Unicode whitespace, plus the marker that SentencePiece treats as a space.
MULTIBYTE_SPACES = (
    "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f▁\u3000"
)
MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in MULTIBYTE_SPACES
]


def bare_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without whitespace, for tokenizers that discard it."""
    words = WordBatch(texts)
    return words.to_arrow(), words.offsets


def spaced_words(
    texts: pa.Array, cut_before: bytes = b" \t\n\v\f\r"
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words with their leading whitespace, for byte-level tokenizers."""
    data, offsets = raw_bytes(texts)
    is_delimiter = np.isin(np.arange(256), list(cut_before))[data]
    split_points = np.flatnonzero(is_delimiter[1:] & ~is_delimiter[:-1]) + 1
    preceding_bytes = (
        data[split_points - 2].astype(np.uint16) << 8 | data[split_points - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~np.isin(preceding_bytes, MULTIBYTE_SPACE_SUFFIXES)]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def prefixed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text, as SentencePiece does, and split it into words.

    Splits on spaces only, because SentencePiece tokens may contain other whitespace.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
    )
    return spaced_words(prefixed, b" ")
