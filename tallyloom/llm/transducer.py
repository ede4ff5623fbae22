"""A deterministic transducer for byte-pair encoding (BPE), and an incremental UTF-8 decoder for token streams.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent token pair
(Berglund, Martens and van der Merwe, 2024). A nondeterministic automaton can therefore guess token boundaries and
validate each token against the previous one. Subset construction makes the automaton deterministic, and is applied
lazily to only the states a corpus reaches.
"""

from array import array
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyloom.llm.texts import raw_bytes

NO_TOKEN = -1
END_SYMBOL = 256
ALPHABET_SIZE = 257
# About 150 MB including states. Above this limit, the transition cache is cleared between batches and rebuilt lazily.
MAX_TRANSITIONS = 2_000_000
# Below this many pieces, a scalar loop is faster than the vectorized path.
MIN_VECTORIZED_PIECES = 64

# A candidate tokenization of the bytes read so far: the last complete token, the trie node for the bytes after it,
# and the lengths of the complete tokens not yet emitted.
Hypothesis = tuple[int, int, tuple[int, ...]]


def compile_merges(tokens: Sequence[bytes]) -> list[tuple[int, int] | None]:
    """Return the pair of ranks that merge into each token, or None for single bytes. ``tokens`` is in rank order."""
    if sorted(tokens[:256]) != [bytes([byte]) for byte in range(256)]:
        raise ValueError("the first 256 ranks must be the single bytes")
    byte_ranks = {token[0]: rank for rank, token in enumerate(tokens[:256])}
    merges: dict[tuple[int, int], int] = {}
    for rank in range(256, len(tokens)):
        parts = [byte_ranks[byte] for byte in tokens[rank]]
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            merged_rank, pos = min(candidates)
            parts[pos : pos + 2] = [merged_rank]
        if len(parts) != 2:
            raise ValueError(
                f"the token of rank {rank} is not a merge of two earlier tokens"
            )
        merges[tuple(parts)] = rank
    return [None] * 256 + list(merges)


class MergeTransducer:
    """A transducer that consumes bytes and emits each token's length as soon as all hypotheses agree on it.

    The required lookahead depends only on the merges, not on the input length.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        parts: Sequence,
        max_transitions: int = MAX_TRANSITIONS,
    ):
        self._lengths = list(map(len, tokens))
        self._parts = parts
        self._merges = {pair: rank for rank, pair in enumerate(parts) if pair}
        # Build a token trie. A node that represents a complete token uses the token's rank as its ID.
        node_ids = {token: rank for rank, token in enumerate(tokens)}
        for token in tokens:
            for length in range(len(token)):
                node_ids.setdefault(token[:length], len(node_ids))
        self._root = node_ids[b""]
        self._children = {
            node_ids[prefix[:-1]] * ALPHABET_SIZE + prefix[-1]: node
            for prefix, node in node_ids.items()
            if prefix
        }
        self._most_transitions = max_transitions
        self._forget()

    def cut(self, pieces: pa.Array) -> np.ndarray:
        """Return the token lengths of all pieces. Pieces are encoded independently, byte by byte in lockstep."""
        data, offsets = raw_bytes(pieces, "\n")
        symbols = data.astype(np.int32)
        output_ids = np.zeros(len(data), np.int32)
        symbols[offsets[1:] - 1] = END_SYMBOL
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions) >= MIN_VECTORIZED_PIECES:
            states, output_ids[positions] = self._follow_all(
                states + symbols[positions]
            ).T
            is_active = symbols[positions] != END_SYMBOL
            positions = positions[is_active] + 1
            states = states[is_active]
        for start, state in zip(positions, states.tolist()):
            for pos in range(start, offsets[np.searchsorted(offsets, start, "right")]):
                state, output_ids[pos] = self._follow(state + symbols.item(pos))
        emitted = pa.array(list(self._outputs), pa.list_(pa.int32())).take(
            output_ids[output_ids > 0]
        )
        self._file_new_transitions()
        return emitted.flatten().to_numpy()

    def step(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Determinize one transition and return the next state and emitted token lengths. The initial state is 0."""
        hypotheses = self._readings(state)
        if symbol == END_SYMBOL:
            return 0, hypotheses[-1][2]
        hypotheses = self._advance(hypotheses, symbol)
        emitted = commonprefix([pending for _, _, pending in hypotheses])
        return (
            self._state(
                [
                    (last_token, node, pending[len(emitted) :])
                    for last_token, node, pending in hypotheses
                ]
            ),
            emitted,
        )

    def _follow(self, transition: int) -> tuple[int, int]:
        """Return a transition's memoized next state and output ID, bypassing the sorted table."""
        if transition not in self._new:
            symbol = transition % ALPHABET_SIZE
            next_state, emitted = self.step(transition - symbol, symbol)
            self._new[transition] = next_state, self._outputs.setdefault(
                emitted, len(self._outputs)
            )
        return self._new[transition]

    def _follow_all(self, transitions: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._transitions, transitions, "right") - 1
        outcomes = self._outcomes[indices]
        cache_misses = np.flatnonzero(self._transitions[indices] != transitions)
        outcomes[cache_misses] = np.reshape(
            list(map(self._follow, transitions[cache_misses].tolist())), (-1, 2)
        )
        return outcomes

    def _file_new_transitions(self) -> None:
        """Flush new transitions from the dictionary to the sorted table, which uses an eighth of the memory."""
        new_transitions = np.array(sorted(self._new), np.int64)
        indices = np.searchsorted(self._transitions, new_transitions, "right")
        is_missing = self._transitions[indices - 1] != new_transitions
        outcomes = np.reshape(
            [
                self._new[transition]
                for transition in new_transitions[is_missing].tolist()
            ],
            (-1, 2),
        )
        self._transitions = np.insert(
            self._transitions, indices[is_missing], new_transitions[is_missing]
        )
        self._outcomes = np.insert(
            self._outcomes, indices[is_missing], outcomes, axis=0
        )
        self._new = {}
        if len(self._transitions) > self._most_transitions:
            self._forget()

    def _advance(self, hypotheses: list[Hypothesis], byte: int) -> list[Hypothesis]:
        """Return the hypotheses that ``byte`` extends, followed by the only one that ends a token at that byte."""
        extended = [
            (last_token, child, pending)
            for last_token, node, pending in hypotheses
            if (child := self._children.get(node * ALPHABET_SIZE + byte)) is not None
        ]
        completed = next(
            (node, self._root, (*pending, self._lengths[node]))
            for last_token, node, pending in extended
            if node < len(self._lengths)
            and (last_token == NO_TOKEN or self._may_follow(last_token, node))
        )
        return [*extended, completed]

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority, by undoing their merges in reverse order."""
        rank_limit = len(self._parts)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _forget(self) -> None:
        # A sentinel row sorts before every transition, so binary search always yields a valid index.
        self._transitions, self._outcomes = np.array([-1]), np.zeros((1, 2), np.int64)
        self._new, self._outputs, self._states, self._packed = {}, {(): 0}, {}, []
        self._state([(NO_TOKEN, self._root, ())])

    def _state(self, hypotheses: list[Hypothesis]) -> int:
        """Return the state ID for a set of hypotheses, registering it if new.

        IDs are multiples of ``ALPHABET_SIZE``, so ``state + symbol`` uniquely identifies a transition.
        """
        values = array("i")
        for last_token, node, pending in hypotheses:
            values.extend((last_token, node, len(pending), *pending))
        packed = values.tobytes()
        if packed not in self._states:
            self._states[packed] = len(self._packed) * ALPHABET_SIZE
            self._packed.append(packed)
        return self._states[packed]

    def _readings(self, state: int) -> list[Hypothesis]:
        values = tuple(array("i", self._packed[state // ALPHABET_SIZE]))
        hypotheses = []
        while values:
            end = 3 + values[2]
            hypotheses.append((values[0], values[1], values[3:end]))
            values = values[end:]
        return hypotheses


# Well-formed UTF-8 sequences per the Unicode standard: min and max lead byte, length, min and max second byte.
LEAD_BYTE_RANGES = [
    (0xC2, 0xDF, 2, 0x80, 0xBF),
    (0xE0, 0xE0, 3, 0xA0, 0xBF),
    (0xE1, 0xEC, 3, 0x80, 0xBF),
    (0xED, 0xED, 3, 0x80, 0x9F),
    (0xEE, 0xEF, 3, 0x80, 0xBF),
    (0xF0, 0xF0, 4, 0x90, 0xBF),
    (0xF1, 0xF3, 4, 0x80, 0xBF),
    (0xF4, 0xF4, 4, 0x80, 0x8F),
]
STATE_BY_LEAD_BYTE = {
    lead: (length - 1, low, high)
    for first, last, length, low, high in LEAD_BYTE_RANGES
    for lead in range(first, last + 1)
}
CHAR_BOUNDARY_STATE = (0, 0, 0)


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that buffers characters split across tokens.

    The state is the number of continuation bytes remaining and the valid range for the next byte. Malformed bytes
    decode to U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return all complete characters, buffering any incomplete trailing sequence."""
        data = self._held + data
        (remaining, low, high), char_start = CHAR_BOUNDARY_STATE, len(data)
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for pos in range(max(len(data) - 3, 0), len(data)):
            if remaining and low <= data[pos] <= high:
                remaining, low, high = remaining - 1, 0x80, 0xBF
            else:
                (remaining, low, high), char_start = (
                    STATE_BY_LEAD_BYTE.get(data[pos], CHAR_BOUNDARY_STATE),
                    pos,
                )
        decode_end = char_start if remaining else len(data)
        self._held = data[decode_end:]
        return data[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
