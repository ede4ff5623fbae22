"""Adversarial test sets generated with the fast gradient sign method (Goodfellow, Shlens and Szegedy, 2015)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tallyloom.functions.batches import to_list_array
from tallyloom.models.network import (
    BATCH_ROWS,
    DenseBatch,
    Network,
    decode_features,
    log_softmax_rows,
)

# Perturbation magnitudes to evaluate, for pixel values scaled to [0, 1].
EPSILONS = (0.01, 0.03, 0.05, 0.07, 0.1)


def evaluate_fgsm_attack(
    df: DataFrame,
    keep: Sequence[str],
    features: Column,
    label: str,
    network: Network,
    epsilons: Sequence[float],
    bounds: tuple[float, float],
    targeted: bool = False,
    with_inputs: bool = False,
) -> DataFrame:
    """Perturb and rescore each example once per epsilon.

    Returns the ``keep`` columns plus ``epsilon, pred_before, pred_after``.

    ``features`` must be dense and in [-1, 1]. Each feature is shifted by epsilon in the direction that increases
    the loss for class ``label`` (or decreases it if ``targeted``), then clipped to range. Epsilon is measured on the
    scale where the features span ``bounds``, and ``with_inputs`` adds the ``perturbed`` array on that scale.
    """
    low, high = bounds
    scale = 2 / (high - low)

    def attack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), BATCH_ROWS)
        )
        for chunk in chunks:
            clean_inputs = decode_features(chunk["_features"])
            outputs = network.outputs(clean_inputs)
            direction = _loss_gradient_sign(
                network, outputs, chunk["_class"].to_numpy()
            ) * (-1 if targeted else 1)
            for epsilon in epsilons:
                perturbed = np.clip(
                    clean_inputs.matrix + epsilon * scale * direction, -1, 1
                )
                columns = {name: chunk[name] for name in keep} | {
                    "epsilon": np.full(len(chunk), float(epsilon)),
                    "pred_before": outputs[-1].argmax(axis=1).astype(np.int32),
                    "pred_after": network.outputs(DenseBatch(perturbed))[-1]
                    .argmax(axis=1)
                    .astype(np.int32),
                }
                if with_inputs:
                    columns["perturbed"] = to_list_array(
                        low + (perturbed + 1) / scale, np.float32
                    )
                yield pa.record_batch(columns)

    result_ddl = "epsilon double, pred_before int, pred_after int" + (
        ", perturbed array<float>" if with_inputs else ""
    )
    schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(result_ddl)])
    return df.select(
        *keep, features.alias("_features"), df[label].alias("_class")
    ).mapInArrow(attack_partition, schema)


def _loss_gradient_sign(
    network: Network, outputs: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the sign of the cross-entropy gradient with respect to the input.

    The gradient is a weighted sum of the differences between each other class's weights and the label's.
    Up to a positive factor, the coefficients are a softmax over only the other classes. Unlike ``p - 1``, this
    does not round to zero when the model is highly confident.
    """
    masked_logits = outputs[-1].copy()
    masked_logits[np.arange(len(labels)), labels] = -np.inf
    other_probs = np.exp(log_softmax_rows(masked_logits))
    *hidden_layers, (output_weights, _) = network.layers()
    gradient = np.empty((len(labels), len(output_weights)))
    for label in np.unique(labels):
        gradient[labels == label] = (
            other_probs[labels == label]
            @ (output_weights - output_weights[:, [label]]).T
        )
    for depth, (weights, _) in reversed(list(enumerate(hidden_layers))):
        gradient = (gradient * outputs[depth] * (1 - outputs[depth])) @ weights.T
    return np.sign(gradient)
