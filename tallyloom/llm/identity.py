"""Unique row identifiers that prevent duplicate keys and duplicate rows from causing partition skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.names import unique_column_name
from tallyloom.llm.frames import materialize_with_size, store
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.storage import release


def with_row_identity(
    df: DataFrame, output_col: str, key: Column | str, *content_cols: Column | str
) -> DataFrame:
    """Add ``output_col``, a struct of ``id``, ``version`` and ``copy`` that uniquely identifies each row.

    ``id`` is the key. For rows that share a key, including null, ``version`` is a hash of ``content_cols`` and
    ``copy`` is a zero-based index among rows with equal content; otherwise both are 0. The identifiers do not depend
    on row order or partitioning. If all keys are unique, the check reads only the keys and no full rows are shuffled.
    """
    hash_col, copy_col, group_col = (
        unique_column_name(f"{output_col}_{suffix}", df)
        for suffix in ("digest", "copy", "group")
    )
    key = F.col(key) if isinstance(key, str) else key

    def add_identity(
        subset: DataFrame, version: Column, copy_index: Column
    ) -> DataFrame:
        fields = (
            key.alias("id"),
            version.cast("bigint").alias("version"),
            copy_index.cast("bigint").alias("copy"),
        )
        return subset.withColumn(output_col, F.struct(*fields)).drop(
            hash_col, copy_col, group_col
        )

    hashed = df.withColumn(hash_col, F.xxhash64(key))
    duplicate_keys = materialize_with_size(
        hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    if not duplicate_keys.rows:
        release(duplicate_keys.frame)
        return add_identity(df, F.lit(0), F.lit(0))

    unique_key_rows, duplicate_key_rows = (
        lookup_join(hashed, duplicate_keys, hash_col, how)
        for how in ("left_anti", "left_semi")
    )
    indexed = _with_group_index(
        duplicate_key_rows.withColumn(group_col, F.xxhash64(key, *content_cols)),
        group_col,
        copy_col,
    )
    # Materialize unless the join is broadcast, or every pass over the unique-key rows would shuffle them again.
    unique_with_identity = add_identity(
        unique_key_rows if duplicate_keys.fits else store(unique_key_rows),
        F.lit(0),
        F.lit(0),
    )
    return unique_with_identity.unionByName(
        add_identity(indexed, F.xxhash64(*content_cols), F.col(copy_col))
    )


def _with_group_index(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add a zero-based row index within each group, shuffling only one row per group and partition."""
    run_col = unique_column_name(f"{output_col}_run", df)
    offset_col = unique_column_name(f"{output_col}_shift", df)
    position_cols = {
        run_col: F.struct(
            F.col(group_col).alias("group"), F.spark_partition_id().alias("part")
        ),
        output_col: F.monotonically_increasing_id(),
    }
    # Materialize, because a task retry might order equal rows differently.
    with_positions = store(
        df.sortWithinPartitions(group_col).withColumns(position_cols)
    )
    runs = with_positions.groupBy(run_col).agg(
        F.min(output_col).alias("first"), F.count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(F.col(run_col)["group"]).orderBy("first")
    ) - F.col("rows")
    offsets = materialize_with_size(
        runs.select(run_col, (preceding_rows - F.col("first")).alias(offset_col))
    )
    return (
        lookup_join(with_positions, offsets, run_col)
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(run_col, offset_col)
    )
