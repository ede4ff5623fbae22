"""Read a folder as a stream and write streams to tables with exactly-once semantics.

Spark's checkpoint records which files belong to each micro-batch, and :class:`BatchedTable` writes are
idempotent per batch ID, so a job can be safely restarted after stopping at any point.
"""

from collections.abc import Callable, Iterator, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime.paths import check_paths
from tallyloom.runtime.settings import overridden
from tallyloom.sources.batched import BatchedTable
from tallyloom.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000
# Compact an upserted table into a full snapshot when a read would span more than this many batches.
COMPACT_AFTER = 32
# State grows with the number of distinct keys, so it is kept off-heap in RocksDB.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so concurrent starts must not interleave their overrides.
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, table: str, source: str, output: str, files_per_batch: int
) -> DataFrame:
    """Validate the job's paths and stream the Parquet files in ``source`` with the schema of ``table``."""
    check_paths(spark, [source], output, may_exist=True)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key``. There is no watermark, so duplicates are dropped however late they arrive.

    Stateful deduplication has no map-side combine, so identical rows are first dropped within each Arrow batch.
    This keeps a heavily duplicated row from overloading the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def process_available_batches(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each new micro-batch since the last run, blocking until all are processed."""
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    with _QUERY_START_LOCK:
        state_store_conf = {
            key: spark.conf.get(key, value)
            for key, value in ROCKSDB_STATE_STORE_CONF.items()
        }
        with overridden(spark, state_store_conf):
            query = (
                writer.foreachBatch(process_batch).trigger(availableNow=True).start()
            )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], output: str
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows after each micro-batch and return the resulting table."""
    table = BatchedTable(
        aggregate_df.sparkSession, f"{output}/table", aggregate_df.schema.toDDL(), key
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, batch_id)
        table.compact(COMPACT_AFTER)

    process_available_batches(aggregate_df, output, upsert_batch)
    return table.read()
