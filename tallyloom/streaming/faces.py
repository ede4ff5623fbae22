"""Streaming inference on face images."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.labels import label_name
from tallyloom.models.store import load_network
from tallyloom.operators.predictions import classify
from tallyloom.runtime.parallel import run_concurrently
from tallyloom.sources.batched import BatchedTable
from tallyloom.sources.faces import decode_faces, filter_rejected_faces
from tallyloom.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_parquet_stream,
)


def track_face_scores(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    model: str = "faces",
) -> DataFrame:
    """Use a saved model to score every incoming face that has valid pixel data, labelled or not.

    Appends to the ``scores`` and ``rejects`` tables.
    """
    network = load_network(spark, models, model)
    scores = BatchedTable(
        spark,
        f"{output}/scores",
        "row_id bigint, pred int, class_name string, confidence double",
    )
    rejects = BatchedTable(
        spark, f"{output}/rejects", "row_id bigint, reason string, n_values int"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_faces(batch_df).persist()
        scored = classify(decoded.filter("grey IS NOT NULL"), "grey", network).select(
            "row_id",
            "pred",
            label_name("pred", network.class_names).alias("class_name"),
            "confidence",
        )
        try:
            run_concurrently(
                spark,
                lambda: scores.write(scored, batch_id),
                lambda: rejects.write(
                    filter_rejected_faces(decoded.filter("grey IS NULL")), batch_id
                ),
            )
        finally:
            decoded.unpersist()

    process_available_batches(
        read_parquet_stream(spark, "face_rows", source, output, files_per_batch),
        output,
        process_batch,
    )
    return scores.read()
