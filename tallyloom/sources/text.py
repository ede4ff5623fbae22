"""Read and write plain text files: lines, and tab-separated counts that round-trip unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into a ``line`` column, one row per line, including blank lines."""
    return spark.read.text(path).toDF("line")


def write_lines(
    df: DataFrame, line_col: Column | str, path: str, mode: str = "errorifexists"
) -> None:
    """Write one line per row. If ``df`` is sorted, reading the part files in name order preserves the sort order."""
    df.select(line_col).write.mode(mode).text(path)


def write_lines_lossless(df: DataFrame, line_col: str, path: str) -> None:
    """Write lines so that they round-trip through :func:`read_lines` unchanged.

    Readers strip a byte order mark (BOM) at the start of a file, so a first line starting with one gets an extra BOM.
    """
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    bom_prefix = F.when(
        is_first_line & F.col(line_col).startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    df.select(F.concat(bom_prefix, line_col)).write.option("maxRecordsPerFile", 0).text(
        path
    )


def write_counts(counts: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write ``n`` and then the keys, tab-separated. The count comes first so that the last key may contain tabs."""
    write_lines(counts, F.concat_ws("\t", "n", *keys), path)


def read_counts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read counts written by :func:`write_counts`."""
    fields = F.split("line", "\t", len(keys) + 1)
    key_cols = [fields[index].alias(key) for index, key in enumerate(keys, 1)]
    return read_lines(spark, path).select(
        *key_cols, fields[0].cast("bigint").alias("n")
    )
