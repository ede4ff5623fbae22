"""Helpers for writing intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyloom.runtime import paths

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; such a session gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tallyloom/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table, deleted on application exit, and read it back.

    Downstream steps benefit from column pruning and accurate size statistics. Row order is not preserved.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    fs, hadoop_path = paths.resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Any other DataFrame is ignored, even if it reads from a materialized one.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = paths.resolve(df.sparkSession, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_with_totals(
    df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the aggregates ``totals`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(total.alias(name) for name, total in totals.items()))
    )
    return materialized_df, observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and the row order within them."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
