"""Parquet tables written incrementally in numbered batches, with atomic commits and idempotent retries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.runtime import paths
from tallyloom.runtime.small import create_local_df


@dataclass(frozen=True)
class BatchedTable:
    """A table stored as one subdirectory per batch, named ``<batch>-<delta or full>-<attempt>``.

    A batch is committed once its ``_SUCCESS`` marker exists, so readers never see partial writes. If a
    batch is written twice, only the later attempt is read. Files are never overwritten or deleted. A
    ``full`` batch is a snapshot of the whole table and supersedes all earlier batches.

    If ``key`` is set, rows are upserted: each replaces the row with the same key from an earlier batch.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()

    def batches(self) -> dict[int, str]:
        """Map each committed batch ID to its directory, in batch order."""
        batch_dirs = [
            marker.rsplit("/", 1)[0]
            for marker in paths.list_matching(self.spark, f"{self.path}/*/_SUCCESS")
        ]
        return {int(_parse_batch_dir_name(path)[0]): path for path in batch_dirs}

    def write(self, rows: DataFrame, batch_id: int, full: bool = False) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` and return a DataFrame over the written files."""
        prefix = f"{self.path}/{batch_id:012d}-{'full' if full else 'delta'}"
        batch_dir = f"{prefix}-{paths.count_matching(self.spark, f'{prefix}-*'):04d}"
        writer = rows.withColumn("batch_no", F.lit(batch_id).cast("bigint")).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(batch_dir)
        return self._scan([batch_dir]).drop("batch_no")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch ``as_of``."""
        batch_dirs = self._needed(as_of)
        df = self._scan(batch_dirs)
        if not self.key or len(batch_dirs) < 2:
            return df.drop("batch_no")
        columns = df.columns[:-1]
        latest_values = [
            F.max_by(name, "batch_no").alias(name)
            for name in columns
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*latest_values).select(*columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single committed batch."""
        return self._scan([self.batches()[batch_id]]).drop("batch_no")

    def compact(self, max_batches: int, as_of: int | None = None) -> None:
        """Compact the batches up to ``as_of`` into a full snapshot if a read would scan more than ``max_batches``."""
        active_dirs = self._needed(as_of)
        if len(active_dirs) > max_batches:
            self.write(
                self.read(as_of),
                int(_parse_batch_dir_name(active_dirs[-1])[0]),
                full=True,
            )

    def superseded(self) -> list[str]:
        """List the batch directories that the current table no longer needs, for a retention policy to expire."""
        active_dirs = self._needed(None)
        return [
            path
            for path in paths.list_matching(self.spark, f"{self.path}/*")
            if active_dirs and path < active_dirs[0]
        ]

    def _needed(self, as_of: int | None) -> list[str]:
        batch_dirs = [
            path
            for batch_id, path in self.batches().items()
            if as_of is None or batch_id <= as_of
        ]
        snapshot_indices = [
            index
            for index, path in enumerate(batch_dirs)
            if _parse_batch_dir_name(path)[1] == "full"
        ]
        return batch_dirs[max(snapshot_indices, default=0) :]

    def _scan(self, batch_dirs: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch_no bigint"
        return (
            self.spark.read.schema(schema).parquet(*batch_dirs)
            if batch_dirs
            else create_local_df(self.spark, [], schema)
        )


def _parse_batch_dir_name(batch_dir: str) -> list[str]:
    return batch_dir.rsplit("/", 1)[1].split("-")
