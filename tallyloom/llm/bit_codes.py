"""One-bit vector quantization with an error bound (RaBitQ; Gao and Long, 2024). Runs within a single search tile.

Each vector's residual from the centroid is randomly rotated, and only the sign bits are kept. Two scalars correct
the estimate: the residual's norm, and its alignment, the cosine similarity between the residual and its code.
"""

from typing import NamedTuple

import numpy as np

WORD_BITS = 64
# Tolerance for float32 rounding error in an estimate, relative to its squared norms.
ROUNDING_TOLERANCE = 1e-5
# Multiple of k: these top candidates get exact distances first, which sets the pruning threshold for the rest.
NUM_INITIAL_CANDIDATES = 16


class BinaryCodes(NamedTuple):
    """Binary codes for a block of vectors, relative to the block's centroid (``centre``)."""

    centre: np.ndarray
    bits: np.ndarray
    lengths: np.ndarray
    alignments: np.ndarray


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random orthogonal transform whose output dimension is padded to whole 64-bit words."""
    num_bits = -(-dimensions // WORD_BITS) * WORD_BITS
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dimensions))
    ).Q.T


def encode(vectors: np.ndarray, rotation: np.ndarray) -> BinaryCodes:
    """Quantize each row of ``vectors`` to a binary code."""
    centroid = vectors.mean(axis=0)
    directions, norms = _normalize_and_rotate(vectors - centroid, rotation)
    alignments = np.where(
        norms > 0, np.abs(directions).sum(axis=1) / np.sqrt(rotation.shape[1]), 1
    )
    return BinaryCodes(
        centroid, np.packbits(directions > 0, axis=1), norms, alignments.clip(max=1)
    )


class DistanceEstimator:
    """Estimates squared distances from codes alone, with error bounds of ``confidence`` standard errors."""

    def __init__(self, codes: BinaryCodes, rotation: np.ndarray, confidence: float):
        self._codes, self._rotate = codes, rotation
        num_bits = rotation.shape[1]
        signs = np.unpackbits(codes.bits, axis=1).astype(np.float32) * 2 - 1
        self._corrected = signs / (
            codes.alignments[:, None] * np.sqrt(num_bits)
        ).astype(np.float32)
        self._cosine_errors = confidence * np.sqrt(
            (codes.alignments**-2 - 1) / (num_bits - 1)
        )

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimates and their error bounds, with one row per query and one column per code."""
        directions, norms = _normalize_and_rotate(
            queries - self._codes.centre, self._rotate
        )
        squared_norms = norms[:, None] ** 2 + self._codes.lengths**2
        norm_products = 2 * np.outer(norms, self._codes.lengths)
        cosines = directions.astype(np.float32) @ self._corrected.T
        return (
            squared_norms - norm_products * cosines,
            norm_products * self._cosine_errors + ROUNDING_TOLERANCE * squared_norms,
        )


def select_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    errors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return indices of vectors that may be in the top ``k`` given their error bounds, excluding infinite estimates."""
    eligible = np.flatnonzero(estimates != np.inf)
    if len(eligible) <= NUM_INITIAL_CANDIDATES * k:
        return eligible
    initial_candidates = eligible[
        np.argpartition(estimates[eligible], NUM_INITIAL_CANDIDATES * k)[
            : NUM_INITIAL_CANDIDATES * k
        ]
    ]
    pruning_threshold = (
        np.sort(euclidean_distances(query, vectors[initial_candidates]))[k - 1] ** 2
    )
    return np.union1d(
        initial_candidates,
        eligible[(estimates - errors)[eligible] <= pruning_threshold],
    )


def euclidean_distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the exact Euclidean distance from ``query`` to each vector."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(residuals, axis=1)
    return (residuals / np.where(norms > 0, norms, 1)[:, None]) @ rotation, norms
