"""Words and their hashes for a block of texts, as flat arrays. These helpers run inside tasks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The text that a task works on at a time. Its arrays take some twenty times as much.
BATCH_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def batch_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Cut rows into runs of about ``limit`` bytes. A text is never cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    firsts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // limit)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def raw_bytes(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by ``suffix``, and the offsets between texts."""
    whole = texts.cast(pa.large_binary()).fill_null(b"")
    ending, nothing = (pa.scalar(part.encode(), whole.type) for part in (suffix, ""))
    joined = pc.binary_join_element_wise(whole, ending, nothing)
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``data`` between two ``offsets``, which count elements."""
    in_bytes = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, in_bytes.buffers()[1], pa.py_buffer(data)]
    )


def unpack_binary(
    values: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`binary_array`."""
    data, offsets = raw_bytes(values.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch between ``offsets`` that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch between ``offsets``, which cover all ``values``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` places lies in any of the half-open spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, which is read eight bytes at a time."""
    octets = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix64(octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(np.ones_like(further), further)
    rest = (
        octets[starts[span] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    np.add.at(
        hashes, span, mix64(mix64(rest) + skipped.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


class SequenceHasher:
    """Hashes any stretch of a sequence of hashes in constant time, from the prefix sums of a polynomial."""

    def __init__(self, items: np.ndarray):
        self._unshift = np.cumprod(np.full(len(items) + 1, GOLDEN_GAMMA_INVERSE))
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(
            items * np.cumprod(np.full(len(items), GOLDEN_GAMMA)), out=self._sums[1:]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


class WordBatch:
    """The words of a block of texts, numbered through. Text ``i`` has those from ``offsets[i]`` to the next offset.

    ``starts`` and ``ends`` place the words in ``data``, where every text is followed by a line feed.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = raw_bytes(texts, "\n")
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        borders = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = borders[0::2]
        self.ends = borders[1::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.Array:
        """The words as binary values."""
        return pack_binary(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def hash_of(self) -> SequenceHasher:
        """Hashes the sequences of words between two arrays of word numbers."""
        return SequenceHasher(span_hashes(self.data, self.starts, self.ends))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``width`` words within one text."""
        firsts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return firsts, self.hash_of(firsts, firsts + width)
