"""A fastText-style text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented as a bag of hashed character n-grams plus the word itself. A text's vector is the mean of
its subword embeddings and feeds a linear softmax layer. An out-of-vocabulary misspelling still shares most of its
n-grams with the intended word, so the two get similar vectors.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.texts import (
    SequenceHasher,
    WordBatch,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

NGRAM_LENGTHS = np.array([3, 4, 5, 6])
NUM_CLASSES = 2
# Limits memory use: a word has about 30 subwords, and hashing them allocates several arrays.
WORDS_PER_BATCH = 4096

# Maximum update per step for an embedding, an output weight and a bias, respectively.
LEARNING_RATES = (4.0, 0.3, 0.5)
MOMENTUM = 0.8
SCALE_DECAY = 0.9
# Additive smoothing: the number of class-neutral occurrences added when estimating a subword's class skew.
SMOOTHING_COUNT = 10
CLASS_SKEW_EXPONENT = 4
MIN_SHARE = 1e-6


class Weights(NamedTuple):
    """Model parameters: one embedding per hash bucket, and the softmax layer applied to the mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class _SparseSumMatrix:
    """A CSR-style sparse matrix. Each row sums the inputs indexed by ``members`` between consecutive ``offsets``."""

    members: np.ndarray
    offsets: np.ndarray
    width: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values[self.members], self.offsets)

    def backward(self, grad_output: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.members, np.repeat(grad_output, np.diff(self.offsets)), self.width
        )


class SubwordBags:
    """A batch of texts encoded as two sparse matrices: texts by distinct words, and words by hash buckets."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        words = WordBatch(texts)
        raw_words = words.to_arrow().dictionary_encode()
        lowercased = (
            word.decode(errors="replace").lower()
            for word in raw_words.dictionary.to_pylist()
        )
        vocab = pa.array(
            [word.strip(string.punctuation) or word for word in lowercased], pa.string()
        ).dictionary_encode()
        word_ids = vocab.indices.take(raw_words.indices).to_numpy().astype(np.intp)
        self.of_texts = _SparseSumMatrix(word_ids, words.offsets, len(vocab.dictionary))
        self.of_words = _build_subword_matrix(vocab.dictionary.to_pylist(), n_buckets)
        self._sizes = np.maximum(
            self.of_texts.forward(np.diff(self.of_words.offsets)), 1
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's subwords."""
        return self.of_texts.forward(self.of_words.forward(bucket_values)) / self._sizes

    def shares(self, text_values: np.ndarray) -> np.ndarray:
        """Distribute each text's value evenly across its subwords and sum by bucket."""
        return self.of_words.backward(self.of_texts.backward(text_values / self._sizes))

    def probabilities(self, weights: Weights) -> np.ndarray:
        """Return the softmax probability of class 1 for each text.

        Only the difference between the two logits matters, and averaging is linear, so embeddings are projected onto
        that difference first.
        """
        bucket_margins = weights.embeddings @ (weights.output[1] - weights.output[0])
        margins = self.means(bucket_margins) + (weights.bias[1] - weights.bias[0])
        return np.exp(-np.logaddexp(0, -margins))

    def gradients(self, weights: Weights, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy with respect to the embeddings and the softmax layer."""
        errors = (self.probabilities(weights) - labels) / len(labels)
        bucket_errors = self.shares(errors).astype(np.float32)
        signs = np.array([-1, 1], np.float32)
        return Weights(
            np.outer(bucket_errors, weights.output[1] - weights.output[0]),
            np.outer(signs, bucket_errors @ weights.embeddings),
            signs * np.float32(errors.sum()),
        )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    n_buckets: int,
    dimensions: int,
    steps: int,
    seed: int,
) -> Weights:
    """Jointly fit the embeddings and softmax layer using full-batch normalised gradient descent with momentum.

    If either class has no examples, there is no decision boundary to learn and only the bias is fitted.
    """
    weights = Weights(
        np.zeros((n_buckets, dimensions), np.float32),
        np.random.default_rng(seed)
        .normal(size=(NUM_CLASSES, dimensions))
        .astype(np.float32),
        np.zeros(NUM_CLASSES, np.float32),
    )
    class_counts = np.bincount(labels, minlength=NUM_CLASSES)
    if not class_counts.all():
        return weights._replace(bias=np.log(class_counts + [1, 0.5]))

    bags = SubwordBags(texts, n_buckets)
    bucket_scales = _compute_gradient_scales(bags, labels)[:, None].astype(np.float32)
    velocities = [np.zeros_like(param) for param in weights]
    grad_norms = [0.0] * len(weights)
    for _ in range(steps):
        gradients = bags.gradients(weights, labels)
        for i, gradient in enumerate(
            gradients._replace(embeddings=gradients.embeddings * bucket_scales)
        ):
            velocities[i] = MOMENTUM * velocities[i] + (1 - MOMENTUM) * gradient
            grad_norms[i] = max(
                SCALE_DECAY * grad_norms[i], float(np.abs(gradient).max())
            )
            weights[i][...] -= velocities[i] * (
                LEARNING_RATES[i] / (grad_norms[i] or 1)
            )
    return weights


def _compute_gradient_scales(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Compute per-bucket gradient multipliers that favour discriminative subwords over merely frequent ones.

    A few words determine the class of a long text. With a uniform learning rate, the model would overfit to the
    many other rare words before learning those few.
    """
    text_word_pairs = np.unique(
        segment_ids(bags.of_texts.offsets) << 32 | bags.of_texts.members
    )
    word_ids = text_word_pairs & 0xFFFFFFFF
    pair_labels = labels[text_word_pairs >> 32]

    def sum_by_bucket(pair_weights: np.ndarray | None) -> np.ndarray:
        return bags.of_words.backward(
            np.bincount(word_ids, pair_weights, bags.of_texts.width)
        )

    class_skew = np.abs(
        sum_by_bucket(pair_labels - pair_labels.sum() / max(len(pair_labels), 1))
    ) / (sum_by_bucket(None) + SMOOTHING_COUNT)
    bucket_share = bags.shares(np.full(len(labels), 1 / len(labels)))
    return class_skew**CLASS_SKEW_EXPONENT / (bucket_share + MIN_SHARE)


def _build_subword_matrix(words: list[str], n_buckets: int) -> _SparseSumMatrix:
    batches = [
        _hash_subwords(words[i : i + WORDS_PER_BATCH], n_buckets)
        for i in range(0, len(words) + 1, WORDS_PER_BATCH)
    ]
    bucket_ids, counts = map(np.concatenate, zip(*batches))
    return _SparseSumMatrix(bucket_ids, lengths_to_offsets(counts), n_buckets)


def _hash_subwords(words: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket IDs of each word's n-grams and of the whole word, and the subword count per word.

    Words are padded with a space on each side to mark their boundaries.
    """
    code_points = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), "<u4")
    space_idx = np.flatnonzero(code_points == ord(" "))
    padded_lengths = np.diff(space_idx) + 1
    lengths = np.column_stack([np.tile(NGRAM_LENGTHS, (len(words), 1)), padded_lengths])
    counts = np.maximum(padded_lengths[:, None] - lengths + 1, 0)
    starts = concat_ranges(np.repeat(space_idx[:-1], lengths.shape[1]), counts.ravel())
    hashes = SequenceHasher(mix64(code_points.astype(np.uint64)))(
        starts, starts + np.repeat(lengths, counts.ravel())
    )
    return (hashes % np.uint64(n_buckets)).astype(np.int32), counts.sum(axis=1)
