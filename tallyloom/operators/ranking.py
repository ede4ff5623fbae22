"""Exact row numbering and top-k selection without moving a whole DataFrame or group into a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.storage import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    name: str = "pos",
    start: int = 0,
    partitions: int | None = None,
    range_id: Column | None = None,
) -> tuple[DataFrame, int]:
    """Sort ``df`` and assign consecutive row numbers. Returns the sorted DataFrame and its row count.

    Rows are numbered within each range partition, then offset by the total size of the preceding partitions.
    ``order_by`` should have no ties and use plain columns, since expressions are re-evaluated for each comparison.
    If ``partitions`` is unset, Spark chooses it from the data size. Spark scans ``df`` an extra time to find the range
    boundaries, unless ``range_id`` gives each row's partition: 0 to ``partitions - 1``, increasing in sort order.
    """
    sorted_df, partition_id = _materialize_sorted(
        df, order_by, name, partitions, range_id
    )
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(name, offset + F.col(name) % 2**ROW_OFFSET_BITS), sum(
        sizes.values()
    )


def with_position(
    df: DataFrame,
    order_by: SortOrder,
    within: Sequence[str] = (),
    name: str = "pos",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add each row's position within its group, like ``row_number`` but with large groups split across tasks.

    After sorting, a group has one contiguous run of rows per partition, so the window only processes one row per run.
    """
    if not within:
        return number_rows(df, order_by, name, start, partitions)[0]
    sorted_df, partition_id = _materialize_sorted(
        df, [*within, *order_by], name, partitions
    )
    keyed_df = sorted_df.withColumn(
        "_run", F.struct(F.struct(*within).alias("group"), partition_id.alias("part"))
    )
    run_stats = keyed_df.groupBy("_run").agg(
        F.count("*").alias("_rows"), F.min(name).alias("_first")
    )
    offsets = run_stats.selectExpr(
        "_run",
        f"sum(_rows) OVER (PARTITION BY _run.group ORDER BY _run.part) - _rows - _first + {start} AS _shift",
    )
    return lookup_join(keyed_df, offsets, "_run").select(
        *df.columns, (F.col(name) + F.col("_shift")).alias(name)
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: SortOrder,
    within: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For a small ``k``, Spark's window group limit optimization trims each group to ``k`` rows before the shuffle.
    Above that optimization's threshold, the rows are ranked with a distributed sort instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        )
    else:
        ranked_df = with_position(df, order_by, within, name, start=1)
    return ranked_df.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def most_common(
    counts: DataFrame, key_col: str, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` keys with the largest ``n`` in each group, breaking ties by ascending key."""
    return top_k(counts, k, [F.desc("n"), key_col], within)


def _materialize_sorted(
    df: DataFrame,
    order_by: SortOrder,
    name: str,
    partitions: int | None,
    range_id: Column | None = None,
) -> tuple[DataFrame, Column]:
    """Sort and checkpoint ``df`` with increasing ids in column ``name``. Also returns a partition id expression."""
    if range_id is not None:
        partitioned_df = df.repartitionById(partitions, range_id)
    else:
        partitioned_df = (
            df.repartitionByRange(partitions, *order_by)
            if partitions
            else df.repartitionByRange(*order_by)
        )
    sorted_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    return sorted_df, F.shiftright(name, ROW_OFFSET_BITS).cast("int")
