"""Backfills that replay a stored table through a streaming job in several micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.files import Job
from tallyloom.runtime import paths
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.tables import read_table, table_path
from tallyloom.streaming import aggregates
from tallyloom.streaming.faces import track_face_scores
from tallyloom.streaming.runner import FILES_PER_BATCH
from tallyloom.streaming.triangles import track_heavy_triangles

BACKFILL_BATCHES = 3


def _backfill(job: Job, spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Stream the first table through ``job``, staging a copy split into more files if it has too few."""
    source_path, *static_paths = (table_path(data_dir, table) for table in tables)
    if _count_parquet_files(spark, source_path) < BACKFILL_BATCHES:
        df = read_table(spark, data_dir, tables[0])
        source_path = new_scratch_path(spark, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / BACKFILL_BATCHES)
        ).parquet(source_path)
    files_per_batch = min(
        math.ceil(_count_parquet_files(spark, source_path) / BACKFILL_BATCHES),
        FILES_PER_BATCH,
    )
    return job(
        spark,
        source_path,
        *static_paths,
        new_scratch_path(spark, job.__name__),
        files_per_batch,
    )


def _count_parquet_files(spark: SparkSession, folder: str) -> int:
    return paths.count_matching(spark, f"{folder}/*.parquet")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts from ``text_lines``."""
    return _backfill(aggregates.track_word_counts, spark, data_dir, "text_lines")


def stream_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each node's degree and first-seen timestamp from ``edge_pairs``."""
    return _backfill(aggregates.track_node_degrees, spark, data_dir, "edge_pairs")


def stream_heavy_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored heavy triangles from ``edge_pairs``."""
    return _backfill(track_heavy_triangles, spark, data_dir, "edge_pairs")


def stream_face_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the saved model's predictions for every valid face in ``face_rows``."""
    return _backfill(track_face_scores, spark, data_dir, "face_rows", "head_weights")


def stream_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill training curves from the mini-batch logs in ``batch_log``."""
    return _backfill(aggregates.track_epoch_history, spark, data_dir, "batch_log")


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each model's daily accuracy from ``model_outputs``."""
    return _backfill(aggregates.track_daily_accuracy, spark, data_dir, "model_outputs")
