"""Batch inference with a trained softmax classifier (linear or multilayer) or an external model.

A features column has one of three formats:

* array of floats or doubles: a dense vector;
* binary: a dense vector of greyscale values, scaled to [-1, 1] before scoring;
* array of integers: passed to an external model unchanged and in order, e.g. as padded token IDs. A network treats
  them as the distinct active indices of a sparse binary vector, which is L2-normalized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyloom.functions.batches import apply_in_batches, to_list_array, regroup_like
from tallyloom.functions.draws import DEFAULT_SEED

BATCH_ROWS = 256
# Weight initialization gains for standardized inputs and for sigmoid activations, which have much lower variance.
FIRST_GAIN, DEEPER_GAIN = 0.3, 8


class DenseBatch(NamedTuple):
    """A batch of dense feature vectors, one per matrix row."""

    matrix: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the batch by a layer's weight matrix."""
        return self.matrix @ weights


class SparseBatch(NamedTuple):
    """A batch of L2-normalized sparse vectors, stored as concatenated feature indices and per-row counts."""

    features: np.ndarray
    lengths: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the batch by a layer's weight matrix."""
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        sums = [
            np.bincount(row_indices, unit_weights, len(self.lengths))
            for unit_weights in weights[self.features].T
        ]
        return np.column_stack(sums) / np.sqrt(np.maximum(self.lengths, 1))[:, None]


def feature_matrix(batch: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length feature vectors to a matrix with one row per vector."""
    if isinstance(batch, (pa.ListArray, pa.LargeListArray)):
        return batch.flatten().to_numpy().reshape(len(batch), -1)
    pixels = np.frombuffer(b"".join(batch.to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    return (np.arange(256) / 127.5 - 1).take(pixels)


def decode_features(batch: pa.Array) -> DenseBatch | SparseBatch:
    """Convert an Arrow batch of features to dense or sparse network input."""
    if isinstance(batch, (pa.ListArray, pa.LargeListArray)) and pa.types.is_integer(
        batch.type.value_type
    ):
        return SparseBatch(batch.flatten().to_numpy(), batch.value_lengths().to_numpy())
    return DenseBatch(feature_matrix(batch).astype(np.float64, copy=False))


class Model(Protocol):
    """Interface for models that map a features column to a column of per-class logits."""

    class_names: Sequence[str]

    def scores(self, features: Column | str) -> Column:
        """Return each row's logits as an array of doubles."""


@dataclass(frozen=True)
class ExternalModel:
    """A model from another library. ``load`` runs once per task and returns a matrix-to-logits function."""

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    class_names: Sequence[str]

    def scores(self, features: Column | str) -> Column:
        """Return each row's logits. All rows must have the same number of features."""

        def load_batch_predictor() -> Callable[[pa.Array], pa.Array]:
            predict = self.load()
            return lambda batch: to_list_array(
                predict(feature_matrix(batch)), np.float64
            )

        return apply_in_batches(
            load_batch_predictor, "array<double>", BATCH_ROWS, features
        )


@dataclass(frozen=True, eq=False)
class Network:
    """A fully connected network with sigmoid hidden activations. ``sizes`` lists the layer sizes, input first.

    All weights and biases are stored in one flat vector, using the layout of MLlib's multilayer perceptron.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray
    class_names: Sequence[str]

    @classmethod
    def untrained(
        cls,
        num_features: int,
        class_names: Sequence[str],
        hidden: Sequence[int] = (),
        seed: int = DEFAULT_SEED,
    ) -> "Network":
        """Initialize a network with a zero output layer and random hidden weights that avoid sigmoid saturation."""
        sizes = (num_features, *hidden, len(class_names))
        network = cls(
            sizes,
            np.zeros(sum((n_in + 1) * n_out for n_in, n_out in pairwise(sizes))),
            class_names,
        )
        rng = np.random.default_rng(seed)
        for depth, (weights, biases) in enumerate(network.layers()[:-1]):
            weights[:] = rng.normal(
                0,
                (DEEPER_GAIN if depth else FIRST_GAIN) / len(weights) ** 0.5,
                weights.shape,
            )
            biases[:] = -weights.sum(axis=0) / 2 if depth else 0
        return network

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights ``[input, unit]`` and biases as views into ``parameters``."""
        layer_params = np.split(
            self.parameters,
            np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(self.sizes)])[
                :-1
            ],
        )
        return [
            (params[:-n_out].reshape(-1, n_out), params[-n_out:])
            for params, n_out in zip(layer_params, self.sizes[1:], strict=True)
        ]

    def outputs(self, inputs: DenseBatch | SparseBatch) -> list[np.ndarray]:
        """Run a forward pass and return each layer's activations, ending with the logits."""
        (weights, biases), *remaining_layers = self.layers()
        activations = [inputs.times(weights) + biases]
        for weights, biases in remaining_layers:
            activations[-1] = (1 + np.tanh(activations[-1] / 2)) / 2
            activations.append(activations[-1] @ weights + biases)
        return activations

    def scores(self, features: Column | str) -> Column:
        """Return each row's logits."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return to_list_array(self.logits(batch), np.float64)

        return apply_in_batches(
            lambda: score_batch, "array<double>", BATCH_ROWS, features
        )

    def classes_of_each(self, features: Column | str) -> Column:
        """Predict a class name for each feature vector in an array, e.g. for each word in a sentence."""

        def classify_batch(batch: pa.ListArray) -> pa.Array:
            class_ids = self.logits(batch.flatten()).argmax(axis=-1).ravel()
            return regroup_like(
                pa.array(self.class_names, pa.string()).take(class_ids), batch
            )

        return apply_in_batches(
            lambda: classify_batch, "array<string>", BATCH_ROWS, features
        )

    def logits(self, batch: pa.Array) -> np.ndarray:
        """Compute a batch's logits. Rows are multiplied separately so identical rows give bit-identical results."""
        inputs = decode_features(batch)
        return self.outputs(
            DenseBatch(inputs.matrix[:, None])
            if isinstance(inputs, DenseBatch)
            else inputs
        )[-1]


def logits_per_network(networks: Sequence[Network], features: Column | str) -> Column:
    """Return an array of every network's logits for each row, using a single round trip to Python."""

    def score_batch(batch: pa.Array) -> pa.Array:
        logits = np.stack([network.logits(batch) for network in networks], axis=1)
        rows = to_list_array(logits.reshape(len(batch) * len(networks), -1), np.float64)
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * len(networks), rows)

    return apply_in_batches(
        lambda: score_batch, "array<array<double>>", BATCH_ROWS, features
    )


def log_softmax_rows(logits: np.ndarray) -> np.ndarray:
    """Compute the log-softmax of each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
