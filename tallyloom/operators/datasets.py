"""Dataset preparation for labelled DataFrames: exact splits, mini-batches, class balancing and sampling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, sort_key_bucket, random_sort_key
from tallyloom.operators.ranking import number_rows, top_k, with_position
from tallyloom.runtime.small import create_local_df


def concat_datasets(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``group_cols``."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"))


def summarize_labels(
    df: DataFrame, split_col: str = "split", label_col: str = "label"
) -> DataFrame:
    """Return ``n``, ``n_unlabelled`` and the sorted distinct ``labels`` per split, plus an overall 'all' row."""
    counts_df = row_counts(df, split_col, label_col)
    agg_exprs = [
        F.zeroifnull(F.sum("n")).alias("n"),
        F.zeroifnull(F.sum(F.when(F.isnull(label_col), F.col("n")))).alias(
            "n_unlabelled"
        ),
        F.sort_array(F.collect_set(label_col)).alias("labels"),
    ]
    return (
        counts_df.groupBy(split_col)
        .agg(*agg_exprs)
        .union(counts_df.agg(F.lit("all"), *agg_exprs))
    )


def split_exact(
    df: DataFrame,
    key: str,
    fractions: Mapping[str, float],
    rest: str,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> Column:
    """Return an expression that randomly assigns the n rows of ``df`` to splits of exactly ``int(fraction * n)`` rows.

    Remaining rows are assigned to ``rest``. ``key`` must be unique. Only the keys are sorted, in random order, to
    find the split boundaries. The expression compares each row's sort key with those boundaries, so the full rows
    are never shuffled.

    Setting ``partitions`` for the sort scans the keys once instead of twice: the sort key is uniformly distributed,
    so Spark does not need to sample it for range partitioning. The splits are the same either way.
    """
    sort_key = random_sort_key(seed, "split", key)
    range_id = sort_key_bucket("draw", partitions) if partitions else None
    ranked_df, num_rows = number_rows(
        df.select(sort_key.alias("draw")),
        ["draw"],
        partitions=partitions,
        range_id=range_id,
    )
    split_ends = list(
        accumulate(int(fraction * num_rows) for fraction in fractions.values())
    )
    upper_bounds = dict(
        ranked_df.filter(F.col("pos").isin(split_ends)).select("pos", "draw").collect()
    )
    split_expr = F.lit(rest)
    for name, end in reversed(list(zip(fractions, split_ends, strict=True))):
        split_expr = (
            F.when(sort_key < upper_bounds[end], name).otherwise(split_expr)
            if end < num_rows
            else F.lit(name)
        )
    return split_expr


def validation_split(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> Column:
    """Return a ``split`` expression that keeps an exact random fraction of 'train' rows and marks the rest 'valid'.

    Rows in other splits are unchanged.
    """
    is_train = F.col("split") == "train"
    split_expr = split_exact(
        df.filter(is_train), key, {"train": train_fraction}, "valid", seed, partitions
    )
    return F.when(is_train, split_expr).otherwise(F.col("split"))


def hold_out_validation(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Replace the ``split`` column of ``df`` with the result of :func:`validation_split`."""
    return df.withColumn(
        "split", validation_split(df, key, train_fraction, seed, partitions)
    )


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    group_cols: Sequence[str] = (),
    seed: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``batch_id`` and ``slot`` for batches of ``batch_size`` rows, in key order or randomized by ``seed``.

    Only the last batch in each group may be partial. Set ``partitions`` if the rows will grow downstream.
    """
    sort_key = F.col(key) if seed is None else random_sort_key(seed, "batch", key)
    ranked_df = with_position(
        df.withColumn("_order", sort_key),
        ["_order"],
        group_cols,
        "_place",
        partitions=partitions,
    )
    return ranked_df.select(
        *df.columns,
        F.expr(f"_place DIV {batch_size} AS batch_id"),
        F.expr(f"int(_place % {batch_size}) AS slot"),
    )


def class_distribution(
    df: DataFrame, splits: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` and ``imbalance`` ratio for every ``split`` and ``class_name``.

    ``imbalance`` is the split's largest class count divided by ``n``.
    """
    zero_rows = [(*pair, 0) for pair in product(splits, class_names)]
    zeros_df = create_local_df(
        df.sparkSession, zero_rows, "split string, class_name string, n bigint"
    )
    grouped = (
        df.selectExpr("split", "class_name", "1L AS n")
        .union(zeros_df)
        .groupBy("split", "class_name")
    )
    max_count = F.max("n").over(Window.partitionBy("split"))
    return grouped.agg(F.sum("n").alias("n")).withColumn(
        "imbalance", F.try_divide(max_count, "n")
    )


def class_weights(df: DataFrame, label_col: str, num_classes: int) -> DataFrame:
    """Return the row count ``n`` and balanced class ``weight`` for each label from 0 to ``num_classes - 1``.

    The weight is N / (num_classes * n), where N is the total count across these classes, or null for an empty class.
    """
    counts_df = row_counts(
        df.filter(F.col(label_col).between(0, num_classes - 1)), label_col
    ).agg(
        F.map_from_entries(F.collect_list(F.struct(label_col, "n"))).alias("sizes"),
        F.sum("n").alias("total"),
    )
    n = F.coalesce(F.col("sizes")[F.col(label_col)], F.lit(0))
    return counts_df.withColumn(
        label_col, F.expr(f"explode(sequence(0, {num_classes - 1}))")
    ).select(
        label_col, n.alias("n"), F.try_divide("total", n * num_classes).alias("weight")
    )


def lookup_class_weight(
    class_id: Column, train_df: DataFrame, label_col: str, num_classes: int
) -> Column:
    """Return an expression for the weight of ``class_id`` in ``train_df``, or 0 if that class has no rows."""
    weights = {
        row[label_col]: row["weight"]
        for row in class_weights(train_df, label_col, num_classes).collect()
    }
    return F.coalesce(
        F.get(F.lit([weights[label] or 0.0 for label in range(num_classes)]), class_id),
        F.lit(0.0),
    )


def first_k_per_class(
    df: DataFrame, group_cols: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows by ``key`` per class (overall if ``group_cols`` is empty), with their ``pos``."""
    return top_k(df, k, [key], group_cols, "pos")


def sample_k_per_class(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``k`` rows uniformly from each class and add their ``pos``. ``key`` must be unique."""
    return top_k(df, k, [random_sort_key(seed, "sample", *key)], group_cols, "pos")


def sample_one_per_class(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one random row per class and add the class size ``n``, in a single aggregation."""
    sampled_row = F.min_by(
        F.struct(*df.drop(*group_cols).columns), random_sort_key(seed, "sample", *key)
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("n"), sampled_row.alias("_row"))
        .select(*group_cols, "n", "_row.*")
    )


def sample_classes(
    df: DataFrame, label_col: str, key: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``k`` classes uniformly, regardless of class size, and return the first row of each by ``key``."""
    first_rows_df = first_k_per_class(df, [label_col], key, 1).drop("pos")
    return first_rows_df.orderBy(random_sort_key(seed, "class", label_col)).limit(k)
