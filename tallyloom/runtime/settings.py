"""Session settings that tune how work is distributed. None of them affects results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallyloom.broadcastBytes"
ROWS_PER_KEY = "spark.tallyloom.rowsPerKey"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

MAX_DEFAULT_BROADCAST_BYTES = 128 * 2**20
# A broadcast table is copied several times while it is built, and a job may hold a few of them.
BROADCASTS_PER_HEAP = 32

# For each session and config key, the active override values, newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum executor memory, in bytes, that one broadcast table may use."""
    configured_bytes = spark.conf.get(BROADCAST_BYTES, None)
    if configured_bytes is not None:
        return int(configured_bytes)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(MAX_DEFAULT_BROADCAST_BYTES, max_heap_bytes // BROADCASTS_PER_HEAP)


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the skew threshold: the number of rows or generated pairs above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY, str(2**16)))


def get_tile_size(spark: SparkSession) -> int:
    """Return the side length of the square tiles used to partition the pairs of a large group."""
    return math.isqrt(get_max_rows_per_key(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If threads overlap, the last to exit restores the original values."""
    with _overrides_lock:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _overrides.setdefault((spark, key), [previous_value]).insert(0, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in settings.items():
                values = _overrides[spark, key]
                values.remove(value)
                if len(values) == 1:
                    del _overrides[spark, key]
                if values[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[0])
