"""Classifier training with MLlib. Every step uses the full-batch gradient, regardless of partitioning.

Examples are a materialized DataFrame with ``split``, ``features`` and ``label`` columns. Models are fitted on the
'train' split only, and evaluated on both 'train' and 'valid'. An optional ``weight`` column scales a row's loss, and
an optional ``n`` column gives the number of identical examples the row represents.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizer, Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.scores import log_loss, predicted_class
from tallyloom.models.network import (
    BATCH_ROWS,
    Network,
    decode_features,
    log_softmax_rows,
    logits_per_network,
)
from tallyloom.runtime.parallel import coalesce_if_small, run_concurrently
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import checkpoint

# Finite replacement for the infinite intercept MLlib returns when the training data has only one class.
SATURATED_LOGIT = 30.0
PERCEPTRON_PARTITION_ROWS = 2**16


class SplitMetrics(NamedTuple):
    """Weighted mean cross-entropy and accuracy for one split."""

    loss: float | None
    accuracy: float


class Epoch(NamedTuple):
    """A network after ``number`` full-batch training steps, with its metrics for each non-empty split."""

    number: int
    network: Network
    fits: dict[str, SplitMetrics]


def train(
    examples_df: DataFrame,
    start: Network,
    epochs: int,
    penalty: float = 0.0,
    checkpoints: int = 3,
) -> list[Epoch]:
    """Train the architecture of ``start`` for ``epochs`` L-BFGS iterations and return the evaluated checkpoints.

    MLlib does not expose intermediate models, so each earlier checkpoint repeats the run with a third of the next
    checkpoint's iterations. The runs are concurrent and add at most 50% more work. ``penalty`` is the L2
    regularization strength for linear models. Networks with hidden layers ignore sample weights. If there is only
    one class, or no training row has features, every checkpoint is ``start``.
    """
    examples_df = _with_sample_weights(examples_df)
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(start.class_names)}
    }
    train_df = examples_df.filter("split = 'train'").withMetadata(
        "label", label_metadata
    )
    max_iters = sorted({max(1, epochs // 3**i) for i in range(checkpoints)})
    networks = [start] * len(max_iters)
    if (
        len(start.class_names) > 1
        and not train_df.filter(F.size("features") > 0).isEmpty()
    ):
        is_linear = len(start.sizes) == 2
        networks = (
            _fit_logistic_regressions(train_df, start, max_iters, penalty)
            if is_linear
            else _fit_perceptrons(train_df, start, max_iters)
        )
    return list(
        map(Epoch, max_iters, networks, _evaluate_networks(examples_df, networks))
    )


def run_gradient_descent(
    examples_df: DataFrame, network: Network, steps: int, learning_rate: float
) -> Iterator[Epoch]:
    """Train a linear network with plain full-batch gradient descent, which MLlib does not provide.

    Yields an ``Epoch`` for the initial network and after each step.
    """
    train_df = _with_sample_weights(examples_df).filter("split = 'train'")
    if train_df.isEmpty():
        yield Epoch(0, network, {})
        return
    for step in range(steps + 1):
        partial_sums_df = train_df.mapInArrow(
            partial(_partition_metrics_and_gradient, network), "sums array<double>"
        )
        totals = (
            partial_sums_df.agg(Summarizer.sum(array_to_vector("sums")))
            .first()[0]
            .toArray()
        )
        (loss, total_weight, num_correct, num_examples), gradient = (
            totals[:4].tolist(),
            totals[4:],
        )
        yield Epoch(
            step,
            network,
            {"train": SplitMetrics(loss / total_weight, num_correct / num_examples)},
        )
        network = replace(
            network,
            parameters=network.parameters - learning_rate * gradient / total_weight,
        )


def history_table(spark: SparkSession, epochs: Iterable[Epoch]) -> DataFrame:
    """Return the training history as a DataFrame with columns ``epoch, split, loss, accuracy``."""
    rows = [
        (epoch.number, split, *metrics)
        for epoch in epochs
        for split, metrics in epoch.fits.items()
    ]
    return create_local_df(
        spark, rows, "epoch int, split string, loss double, accuracy double"
    )


def _with_sample_weights(examples_df: DataFrame) -> DataFrame:
    weight, n = (
        F.col(name) if name in examples_df.columns else F.lit(1)
        for name in ("weight", "n")
    )
    train_valid_df = examples_df.filter("split IN ('train', 'valid')")
    return train_valid_df.withColumns({"weight": (weight * n).cast("double"), "n": n})


def _fit_logistic_regressions(
    train_df: DataFrame, start: Network, max_iters: Sequence[int], penalty: float
) -> list[Network]:
    if dict(train_df.dtypes)["features"] == "array<int>":
        # Vectorize only the observed features, so a wide, mostly unused feature space stays cheap to fit.
        terms_df = train_df.withColumn(
            "features", F.col("features").cast("array<string>")
        )
        vectorizer = CountVectorizer(
            inputCol="features", outputCol="present", vocabSize=start.sizes[0]
        ).fit(terms_df)
        vectors_df = Normalizer(inputCol="present", outputCol="vector").transform(
            vectorizer.transform(terms_df)
        )
        feature_indices = np.array(vectorizer.vocabulary, int)
    else:
        vectors_df, feature_indices = train_df.withColumn(
            "vector", array_to_vector("features")
        ), slice(None)
    regression = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        family="multinomial",
        regParam=penalty,
        standardization=False,
    )
    cached_df = vectors_df.select("vector", "label", "weight").persist()

    def fit(max_iter: int) -> Network:
        model = regression.fit(
            coalesce_if_small(cached_df, like=train_df), {regression.maxIter: max_iter}
        )
        network = Network.untrained(start.sizes[0], start.class_names)
        ((weights, biases),) = network.layers()
        weights[feature_indices] = model.coefficientMatrix.toArray().T
        biases[:] = np.nan_to_num(
            model.interceptVector.toArray(), posinf=SATURATED_LOGIT
        )
        return network

    try:
        return run_concurrently(
            train_df.sparkSession, *(partial(fit, max_iter) for max_iter in max_iters)
        )
    finally:
        cached_df.unpersist()


def _fit_perceptrons(
    train_df: DataFrame, start: Network, max_iters: Sequence[int]
) -> list[Network]:
    # MLlib stacks each partition's rows into blocks and gives the final partial block full weight. Hash partitioning
    # with hundreds of blocks per partition keeps that bias small and independent of the input's storage layout.
    hashed_df = train_df.select(
        "features", "label", F.xxhash64(*train_df.columns).alias("draw")
    )
    hashed_df = hashed_df.repartition(
        1 + train_df.count() // PERCEPTRON_PARTITION_ROWS, "draw"
    ).sortWithinPartitions("draw")
    unscaled_df = checkpoint(
        hashed_df.withColumn("features", array_to_vector("features"))
    )
    scaler = StandardScaler(inputCol="features", outputCol="vector", withMean=True).fit(
        unscaled_df
    )
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    perceptron = MultilayerPerceptronClassifier(
        featuresCol="vector", layers=list(start.sizes), initialWeights=start.parameters
    )

    def fit(max_iter: int) -> Network:
        model = perceptron.fit(
            scaler.transform(unscaled_df), {perceptron.maxIter: max_iter}
        )
        network = replace(start, parameters=model.weights.toArray().copy())
        # Fold standardization into the first layer so the network accepts unscaled features.
        weights, biases = network.layers()[0]
        weights /= np.where(std > 0, std, np.inf)[:, None]
        biases -= mean @ weights
        return network

    return run_concurrently(
        train_df.sparkSession, *(partial(fit, max_iter) for max_iter in max_iters)
    )


def _evaluate_networks(
    examples_df: DataFrame, networks: Sequence[Network]
) -> list[dict[str, SplitMetrics]]:
    logits = F.posexplode(logits_per_network(networks, "features")).alias(
        "place", "scores"
    )
    loss = F.try_divide(
        F.sum(F.col("weight") * log_loss("scores", "label")), F.sum("weight")
    )
    accuracy = F.sum(
        F.col("n") * (predicted_class("scores") == F.col("label")).cast("int")
    ) / F.sum("n")
    rows = sorted(
        examples_df.select("*", logits)
        .groupBy("place", "split")
        .agg(loss, accuracy)
        .collect()
    )
    return [
        {
            split: SplitMetrics(*metrics)
            for network_idx, split, *metrics in rows
            if network_idx == i
        }
        for i in range(len(networks))
    ]


def _partition_metrics_and_gradient(
    network: Network, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of partition totals: weighted loss, weight, correct count, example count, then loss gradient."""
    totals = np.zeros(4 + len(network.parameters))
    for chunk in (
        batch.slice(offset, BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), BATCH_ROWS)
    ):
        inputs = decode_features(chunk["features"])
        labels, weights, n = (
            chunk[name].to_numpy() for name in ("label", "weight", "n")
        )
        log_probs = log_softmax_rows(network.outputs(inputs)[-1])
        one_hot = np.eye(network.sizes[-1])[labels]
        error = (np.exp(log_probs) - one_hot) * weights[:, None]
        sums = [
            -weights @ log_probs[one_hot > 0],
            weights.sum(),
            n @ (log_probs.argmax(axis=1) == labels),
            n.sum(),
        ]
        totals += np.concatenate(
            [sums, (inputs.matrix.T @ error).ravel(), error.sum(axis=0)]
        )
    yield pa.record_batch({"sums": [totals]})
