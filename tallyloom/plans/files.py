"""Helpers for running file-based jobs on a directory of tables. Output goes to the cluster's shared directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.tables import read_table, table_path
from tallyloom.sources.text import write_lines_lossless

Job = Callable[..., DataFrame]


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table of lines, unchanged, as text files and return the output directory."""
    output_dir = new_scratch_path(spark, table)
    write_lines_lossless(
        repartition_small_scan(read_table(spark, data_dir, table)), "line", output_dir
    )
    return output_dir


def run_on_lines(job: Job, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Export a table of lines as text files and run a job on them."""
    return job(
        spark,
        export_text_files(spark, data_dir, table),
        new_scratch_path(spark, job.__name__),
    )


def run_on_tables(
    job: Job, spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    """Run a job that reads Parquet tables."""
    return job(
        spark,
        *(table_path(data_dir, table) for table in tables),
        new_scratch_path(spark, job.__name__)
    )
