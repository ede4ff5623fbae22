"""A trie of sorted sets for batched similarity search. Runs within a single tile of the join."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyloom.llm.texts import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as ascending ``tokens`` delimited by ``offsets``. ``sizes`` also count tokens unique to a set."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray


def similar_sets(
    indexed: OrderedSets, probes: OrderedSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set IDs, each with the IDs of the probes whose Jaccard similarity to it is at least ``threshold``.

    Indexed sets with a common prefix share a trie path, so a probe's overlap with that prefix is computed only once.
    A probe is pruned from a subtree when its overlap, plus the remaining tokens of either the probe or the subtree's
    longest set, is below the overlap required by the subtree's smallest set.
    """
    vocab, ranks = np.unique(
        np.concatenate([indexed.tokens, probes.tokens]), return_inverse=True
    )
    trie = _Trie(ranks[: len(indexed.tokens)], indexed.offsets)
    probe_index = _ProbeIndex(ranks[len(indexed.tokens) :], probes.offsets, len(vocab))
    # overlap / (a + b - overlap) >= p / q is equivalent to (p + q) * overlap >= p * (a + b).
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator

    probe_ids = np.arange(len(probes.sizes))
    stack = [
        (leaves, 0, probe_ids, np.zeros_like(probe_ids))
        for leaves in trie.branches(trie.leaves, 0)
    ]
    while stack:
        leaves, depth, candidates, overlap = stack.pop()
        label = trie.label(leaves, depth)
        depth += len(label)
        overlap = overlap + probe_index.overlaps(label)[candidates]
        lengths = trie.lengths[leaves]
        deficit = (
            size_weight * (probes.sizes[candidates] + indexed.sizes[leaves].min())
            - overlap_weight * overlap
        )
        feasible = np.flatnonzero(overlap_weight * (lengths.max() - depth) >= deficit)
        feasible = feasible[
            overlap_weight * probe_index.remaining(candidates[feasible], label[-1])
            >= deficit[feasible]
        ]
        if not len(feasible):
            continue
        candidates, overlap = candidates[feasible], overlap[feasible]
        for set_id in leaves[lengths == depth]:
            yield set_id, candidates[
                overlap_weight * overlap
                >= size_weight * (probes.sizes[candidates] + indexed.sizes[set_id])
            ]
        stack += [
            (branch, depth, candidates, overlap)
            for branch in trie.branches(leaves[lengths > depth], depth)
        ]


class _Trie:
    """A path-compressed trie stored as lexicographically sorted leaves. A node is a range of leaves and a depth."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._tokens = tokens
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        sort_keys = [
            set_tokens.tobytes()
            for set_tokens in np.split(tokens.astype(">u4"), offsets[1:-1])
        ]
        self.leaves = np.array(
            sorted(range(len(self.lengths)), key=sort_keys.__getitem__), np.int64
        )

    def branches(self, leaves: np.ndarray, depth: int) -> list[np.ndarray]:
        """Group leaves that share a prefix of ``depth`` tokens by their next token."""
        return np.split(
            leaves,
            np.flatnonzero(run_start_mask(self._tokens[self._starts[leaves] + depth])),
        )[1:]

    def label(self, leaves: np.ndarray, depth: int) -> np.ndarray:
        """Return the longest common prefix of ``leaves``, starting at ``depth``."""
        outer_leaves = leaves[[0, -1]]
        min_length = self.lengths[outer_leaves].min()
        first, last = (
            self._tokens[start + depth : start + min_length]
            for start in self._starts[outer_leaves]
        )
        return first[: np.argmax(np.append(first != last, True))]


class _ProbeIndex:
    """An inverted index from tokens to probes, and a forward index from probes to tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, vocab_size: int):
        probe_ids = segment_ids(offsets)
        self._uses = np.bincount(tokens, minlength=vocab_size)
        self._first_use = lengths_to_offsets(self._uses)
        self._users = probe_ids[np.argsort(tokens)]
        self._alphabet = vocab_size
        self._ends = offsets[1:]
        self._entries = probe_ids * vocab_size + tokens

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each probe contains."""
        postings = self._users[
            concat_ranges(self._first_use[tokens], self._uses[tokens])
        ]
        return np.bincount(postings, minlength=len(self._ends))

    def remaining(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens that sort after ``token`` in each of the given probes."""
        return self._ends[probe_ids] - np.searchsorted(
            self._entries, probe_ids * self._alphabet + token, "right"
        )
