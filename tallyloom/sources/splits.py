"""Read and write datasets stored with one folder per split."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.datasets import concat_datasets
from tallyloom.runtime import paths
from tallyloom.runtime.small import create_local_df


def write_splits(
    df: DataFrame, root: str, file_format: str = "parquet"
) -> dict[str, str]:
    """Write ``df`` partitioned by ``split`` in one pass and return each split's folder. The files omit that column."""
    df.write.save(root, file_format, partitionBy="split")
    return {
        folder.rsplit("=", 1)[1]: folder
        for folder in paths.list_matching(df.sparkSession, f"{root}/split=*")
    }


def read_splits(
    spark: SparkSession,
    split_paths: Mapping[str, str],
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read and union the given splits, adding a ``split`` column with each split's name."""
    reader = spark.read.format(file_format).schema(schema).options(**options)
    split_dfs = [
        reader.load(path).withColumn("split", F.lit(name))
        for name, path in split_paths.items()
    ]
    return (
        concat_datasets(*split_dfs)
        if split_dfs
        else create_local_df(spark, [], f"{schema}, split string")
    )
