"""Read-only path utilities for any file system that Spark can access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def check_paths(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str | None = None,
    may_exist: bool = False,
) -> None:
    """Raise if an input is missing, or if the output overlaps an input or already exists (unless ``may_exist``)."""
    if output == "":
        raise ValueError("the output path is empty")
    for path in inputs:
        if not path or not exists(spark, path):
            raise FileNotFoundError(f"no input at '{path}'")
        if output and paths_overlap(spark, path, output):
            raise ValueError(f"the output {output} overlaps the input {path}")
    if output and not may_exist and exists(spark, output):
        raise FileExistsError(f"the output {output} already exists")


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which may be a glob pattern, matches at least one file or directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) or count_matching(spark, path) > 0


def is_non_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``."""
    return _qualify_path(spark, path).toUri().toASCIIString()


def get_input_file_sizes(df: DataFrame, at_most: int) -> list[int] | None:
    """Return the size in bytes of each input file of ``df``, or None if it has none or more than ``at_most``."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= at_most:
        return None
    resolved_paths = (
        resolve(spark, getattr(spark._jvm, "java.net.URI")(file)) for file in files
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def paths_overlap(spark: SparkSession, pattern: str, directory: str) -> bool:
    """Return whether a path or glob pattern matches ``directory``, a path under it, or one of its ancestors."""
    pattern_parts, directory_parts = (
        _qualify_path(spark, path).toString().split("/")
        for path in (pattern, directory)
    )
    depth = min(len(pattern_parts), len(directory_parts))
    pattern_prefix = "/".join(pattern_parts[:depth])
    directory_prefix = "/".join(directory_parts[:depth])
    return pattern_prefix == directory_prefix or directory_prefix in list_matching(
        spark, pattern_prefix
    )


def _qualify_path(spark: SparkSession, path: str):
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path)
