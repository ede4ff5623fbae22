"""Document toxicity scoring using bag-of-subwords embeddings trained on a bounded labelled sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.names import unique_column_name
from tallyloom.functions.reuse import evaluate_once
from tallyloom.llm.frames import materialize_with_size, map_texts, store, text_or_empty
from tallyloom.llm.subword_bags import NUM_CLASSES, SubwordBags, Weights, train
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import release

TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 8 * 2**20,
    num_buckets: int = 2**19,
    dimensions: int = 4,
    steps: int = 60,
    seed: int = DEFAULT_SEED,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
) -> Weights:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``, using only their text as input.

    Training runs on the driver, on a random sample of untruncated texts capped at ``sample_rows`` rows and
    ``sample_bytes`` bytes in total. Each class gets half of each limit. Texts are deduplicated and assigned their
    majority label. Null keys and other label values are ignored. If only one class is present, the model always
    predicts it; if there are no labels, it predicts class 0.
    """
    texts_df = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    texts_df = texts_df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    valid_labels_df = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_lookup = materialize_with_size(valid_labels_df.distinct())
    labelled_df = lookup_join(
        texts_df.select("key", "draw", F.octet_length("text").alias("bytes")),
        label_lookup,
        "key",
    )
    candidates_df = store(
        labelled_df.filter(F.col("bytes") <= sample_bytes // NUM_CLASSES)
        .groupBy("draw", "bytes")
        .agg(
            F.min("key").alias("key"), (F.avg("label") > 0.5).cast("int").alias("label")
        )
    )
    selected_rows = []
    for class_id in range(NUM_CLASSES):
        rows = (
            candidates_df.filter(F.col("label") == class_id)
            .orderBy("draw")
            .take(sample_rows // NUM_CLASSES)
        )
        selected_rows += rows[
            : np.searchsorted(
                np.cumsum([row.bytes for row in rows]),
                sample_bytes // NUM_CLASSES,
                "right",
            )
        ]
    selected_df = F.broadcast(
        create_local_df(docs.sparkSession, selected_rows, candidates_df.schema.toDDL())
    )
    release(label_lookup.frame, candidates_df)
    sample = (
        texts_df.join(selected_df, ["key", "draw"])
        .select("draw", "text", "label")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        num_buckets,
        dimensions,
        steps,
        seed,
    )


def score_toxicity(
    docs: DataFrame, weights: Weights, text: str = "text", name: str = "score"
) -> DataFrame:
    """Add a column with the toxicity probability of each full text, without a shuffle.

    Null or empty texts are scored using only the bias. Rows are scored independently, so duplicate rows and
    empty input are supported.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(weights))

    def score_batch(texts: pa.Array) -> pa.Array:
        model = Weights(*broadcast_weights.value)
        return pa.array(
            SubwordBags(texts, len(model.embeddings)).probabilities(model), pa.float64()
        )

    return repartition_small_scan(docs).withColumn(
        name, evaluate_once(map_texts(score_batch, "double", text))
    )


def drop_toxic(
    docs: DataFrame,
    weights: Weights,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name("score", docs)
    return (
        score_toxicity(docs, weights, text, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
