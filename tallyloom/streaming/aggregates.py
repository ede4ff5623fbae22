"""Streaming counts and averages that handle late, duplicate and out-of-order rows.

Each job processes the new Parquet files in ``source``, upserts into ``<output>/table`` and returns that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.history import EPOCH_KEY, epoch_history
from tallyloom.operators.metrics import accuracy
from tallyloom.operators.predictions import OUTPUT_KEY, labelled_predictions
from tallyloom.operators.words import word_count
from tallyloom.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    upsert_aggregate,
    read_parquet_stream,
)


def track_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update word counts from a stream of text lines."""
    lines = read_parquet_stream(spark, "text_lines", source, output, files_per_batch)
    return upsert_aggregate(word_count(lines, "line"), ["word"], output)


def track_node_degrees(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each node's degree and first-seen timestamp from a stream of edges.

    Each undirected edge counts once towards the degrees, but its duplicates can still supply an earlier timestamp.
    """
    raw_edges = read_parquet_stream(
        spark, "edge_pairs", source, output, files_per_batch
    ).filter("u != v")
    new_edges = deduplicate_stream(
        raw_edges.selectExpr("least(u, v) AS u", "greatest(u, v) AS v"), ["u", "v"]
    )
    node_stats = (
        raw_edges.unionByName(
            new_edges.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .selectExpr("explode(array(u, v)) AS node", "is_new", "seen_at")
        .groupBy("node")
        .agg(F.count("is_new").alias("degree"), F.min("seen_at").alias("first_seen"))
    )
    return upsert_aggregate(node_stats, ["node"], output)


def track_epoch_history(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update per-epoch loss and accuracy from a stream of mini-batch logs."""
    batch_log = read_parquet_stream(spark, "batch_log", source, output, files_per_batch)
    deduplicated = deduplicate_stream(batch_log, [*EPOCH_KEY, "batch"])
    epoch_metrics = epoch_history(deduplicated, F.max("logged_at").alias("last_logged"))
    return upsert_aggregate(epoch_metrics, EPOCH_KEY, output)


def track_daily_accuracy(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each model's accuracy per UTC day from its logged outputs on unperturbed inputs."""
    model_outputs = read_parquet_stream(
        spark, "model_outputs", source, output, files_per_batch
    )
    predictions = labelled_predictions(
        model_outputs.filter("attack = 'none' AND scored_at IS NOT NULL")
    )
    utc_day = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400))) AS day"
    deduplicated = deduplicate_stream(
        predictions.selectExpr(*OUTPUT_KEY, "label", "pred", utc_day), OUTPUT_KEY
    )
    return upsert_aggregate(
        accuracy(deduplicated, ["model", "day"]), ["model", "day"], output
    )
