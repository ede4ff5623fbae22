"""Helpers for tuning partition counts and running Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime.paths import get_input_file_sizes
from tallyloom.runtime.settings import get_shuffle_partitions

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20
SMALL_INPUT_BYTES = 16 * 2**20
SMALL_INPUT_FILES = 32
MAX_CONCURRENT_ACTIONS = 8


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough files or bytes to utilize the cluster is not shuffled.
    """
    cores = _get_default_parallelism(df)
    file_sizes = get_input_file_sizes(df, at_most=cores // 2)
    leaves_cores_idle = (
        file_sizes
        and 2 * sum(1 + size // ROW_GROUP_BYTES for size in file_sizes) <= cores
    )
    return df.repartition(cores) if leaves_cores_idle else df


def coalesce_if_small(df: DataFrame, like: DataFrame) -> DataFrame:
    """Coalesce ``df`` if ``like`` reads only a few small files, to reduce task overhead across repeated passes."""
    file_sizes = get_input_file_sizes(like, at_most=SMALL_INPUT_FILES)
    return (
        df.coalesce(1 + 4 * sum(file_sizes) // SMALL_INPUT_BYTES) if file_sizes else df
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are known to total only a few megabytes."""
    file_sizes = get_input_file_sizes(df, at_most=SMALL_INPUT_FILES)
    return file_sizes is not None and sum(file_sizes) <= SMALL_INPUT_BYTES


def get_expansion_partitions(df: DataFrame) -> int:
    """Return the partition count to use before a high fan-out step, where Spark would choose too few."""
    return (
        _get_default_parallelism(df)
        if is_small_input(df)
        else max(_get_default_parallelism(df), get_shuffle_partitions(df.sparkSession))
    )


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action on a background thread in the caller's job group.

    On exit, wait for all actions and raise the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: Any) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
