"""Output directory management for jobs."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.names import quoted
from tallyloom.runtime import paths
from tallyloom.runtime.parallel import background
from tallyloom.runtime.settings import overridden

OVERWRITE_MARKER = "_REPLACEABLE_BY_"
# Concurrent writers let a task skip buffering and sorting its rows. Above 32 output partitions it falls back to sorting.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Each open file buffers one row group.
CONCURRENT_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class JobOutput:
    """A job's output directory, with one subdirectory per result. ``start`` runs any action in the background."""

    spark: SparkSession
    root: str
    mode: str
    start: Callable[..., Future]

    def path(self, name: str) -> str:
        """Return the output path for the result ``name``."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back so that downstream steps do not recompute it."""
        writer = (
            df.write.option("parquet.block.size", CONCURRENT_ROW_GROUP_BYTES)
            if partition_by
            else df.write
        )
        with overridden(
            df.sparkSession, CONCURRENT_WRITERS_CONF if partition_by else {}
        ):
            writer.parquet(self.path(name), self.mode, partitionBy=list(partition_by))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(quoted, df.columns))
        )

    def quarantine(self, df: DataFrame) -> None:
        """Write rows to the ``rejects`` table in the background."""
        self.start(self.table, "rejects", df)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable JSON Lines report in the background."""
        self.start(
            df.write.option("ignoreNullFields", "false").json,
            self.path(name),
            self.mode,
        )


@contextmanager
def job_output(
    spark: SparkSession, root: str, *inputs: str, rerun_by: str | None = None
) -> Iterator[JobOutput]:
    """Validate a job's paths on entry and wait for all of its writes to finish on exit.

    The output directory must be new or empty. A job that passes its name as ``rerun_by`` creates an ownership marker
    that lets it overwrite its results on reruns. A job never overwrites a directory that lacks its own marker.
    """
    paths.check_paths(spark, inputs, root, may_exist=True)
    marker = f"{root}/{OVERWRITE_MARKER}{rerun_by}"
    if paths.is_non_empty(spark, root) and not (
        rerun_by and paths.exists(spark, marker)
    ):
        raise FileExistsError(f"the output {root} already exists")
    if rerun_by:
        file_system, marker_path = paths.resolve(spark, marker)
        file_system.createNewFile(marker_path)
    with background(spark) as start:
        yield JobOutput(
            spark, root.rstrip("/"), "overwrite" if rerun_by else "errorifexists", start
        )
