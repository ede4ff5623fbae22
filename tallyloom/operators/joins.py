"""Skew-resistant joins for data in which a single key accounts for a large share of the rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tallyloom.functions.names import hashable_columns, unique_column_name
from tallyloom.runtime.settings import (
    get_broadcast_budget,
    get_max_rows_per_key,
    get_shuffle_partitions,
)
from tallyloom.runtime.storage import materialize_with_totals

# Per-row and per-field size in a join's hash table, excluding variable-length data.
ROW_BYTES = 40
FIELD_BYTES = 8
# A key outside the 10,000 most frequent has under 0.01% of the rows and does not need salting.
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and byte size, used to decide whether to broadcast it."""

    frame: DataFrame
    rows: int
    bytes: int

    @classmethod
    def at_most(cls, df: DataFrame, max_rows: int) -> "Sized":
        """Estimate the size of a DataFrame of fixed-width columns. The caller must guarantee the ``max_rows`` bound."""
        return cls(df, max_rows, max_rows * (ROW_BYTES + FIELD_BYTES * len(df.columns)))

    @classmethod
    def measure(cls, df: DataFrame) -> "Sized":
        """Materialize a DataFrame and measure its size in the same pass."""
        byte_lengths = [
            F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
            for field in df.schema
            if not isinstance(field.dataType, (NumericType, BooleanType))
        ]
        row_size = sum(byte_lengths, F.lit(ROW_BYTES + FIELD_BYTES * len(df.columns)))
        materialized_df, totals = materialize_with_totals(
            df, rows=F.count("*"), bytes=F.sum(row_size)
        )
        return cls(materialized_df, totals["rows"], totals["bytes"] or 0)

    @property
    def fits(self) -> bool:
        """Whether the DataFrame is within the session's broadcast budget."""
        return self.bytes <= get_broadcast_budget(self.frame.sparkSession)

    def for_shuffle(self) -> DataFrame:
        """Return the DataFrame, hinting a shuffle hash join if one partition fits the budget. This avoids two sorts."""
        spark = self.frame.sparkSession
        partition_fits = self.bytes <= get_broadcast_budget(
            spark
        ) * get_shuffle_partitions(spark)
        return self.frame.hint("shuffle_hash") if partition_fits else self.frame


def salted_join(
    df: DataFrame, lookup: Sized, on: list[str], uses: Column, how: str
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup``, salting each key across a number of tasks proportional to ``uses``.

    ``uses`` is an upper bound on the key's row count and must have the same value on both sides. The salt
    is a hash of the whole row and its partition id, so exact duplicates are spread out too and a retried task
    sends every row to the same partition.
    """
    spark = df.sparkSession
    required_salts = F.ceil(F.coalesce(uses, F.lit(1)) / get_max_rows_per_key(spark))
    num_salts = F.least(required_salts, F.lit(8 * get_shuffle_partitions(spark)))
    value_cols = [name for name in lookup.frame.columns if name not in df.columns]
    salt_col = unique_column_name("_salt", df, lookup.frame)
    left = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns(df)), num_salts),
    )
    right = lookup.for_shuffle().select(
        *on, *value_cols, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(salt_col)
    )
    return left.join(right, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Sized,
    on: str,
    how: str = "inner",
    uses: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. ``how`` is inner, left, left_semi or left_anti.

    A lookup table within the broadcast budget is broadcast. A larger one is shuffle-joined with the hot keys
    salted. Hot keys are found by counting rows in ``df``, unless the caller passes ``uses``: a DataFrame of every
    key in ``df``, matched or not, with an upper bound on its row count.
    """
    sized_lookup = lookup if isinstance(lookup, Sized) else Sized.measure(lookup)
    if sized_lookup.fits:
        return df.join(F.broadcast(sized_lookup.frame), on, how)

    key_hash = F.xxhash64(on).alias("_digest")
    if uses is None:
        key_counts = df.groupBy(key_hash).agg(F.count("*").alias("_uses"))
    else:
        key_counts = uses.toDF(on, "_uses").select(key_hash, "_uses")
    hot_keys = Sized.measure(
        key_counts.filter(F.col("_uses") > get_max_rows_per_key(df.sparkSession))
        .groupBy("_digest")
        .agg(F.max("_uses").alias("_uses"))
        .orderBy(F.desc("_uses"), "_digest")
        .limit(MAX_SALTED_KEYS)
    )
    if not hot_keys.rows:
        return df.join(sized_lookup.for_shuffle(), on, how)
    hash_col, count_col = (
        unique_column_name(name, df, sized_lookup.frame)
        for name in hot_keys.frame.columns
    )
    left, right = (
        side.withColumn(hash_col, key_hash)
        .join(F.broadcast(hot_keys.frame.toDF(hash_col, count_col)), hash_col, "left")
        .drop(hash_col)
        for side in (df, sized_lookup.frame)
    )
    return salted_join(
        left, replace(sized_lookup, frame=right), [on], F.col(count_col), how
    ).drop(count_col)


def sparse_lookup_join(df: DataFrame, lookup: Sized, on: str, how: str) -> DataFrame:
    """Left or left_anti join a wide ``df`` to a lookup table that matches few rows. Keys must be unique on both sides.

    If the lookup table is too large to broadcast, a bitmap of its key hashes is broadcast instead, within the same
    budget. Only rows whose bit is set are shuffled and joined; the rest cannot match and skip the shuffle.
    """
    if lookup.fits:
        return lookup_join(df, lookup, on, how)

    num_words = max(
        1,
        min(
            lookup.rows,
            get_broadcast_budget(df.sparkSession) // (ROW_BYTES + 2 * FIELD_BYTES),
        ),
    )
    word_col, bits_col = (unique_column_name(name, df) for name in ("_word", "_bits"))
    word_index = F.pmod(F.shiftright(F.xxhash64(on), 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(on), F.lit(64)).cast("int"),
    )
    bitmap = lookup.frame.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined_df = df.withColumn(word_col, word_index).join(
        F.broadcast(bitmap), word_col, "left"
    )
    is_set = F.zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    candidate_df, unmatched_df = (
        joined_df.filter(condition).drop(word_col, bits_col)
        for condition in (is_set, ~is_set)
    )
    return candidate_df.join(lookup.for_shuffle(), on, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def limit_to_broadcast_budget(lookup: Sized, frequency_col: str) -> DataFrame:
    """Keep the most frequent keys that fit the broadcast budget. For keys like words, these cover nearly all rows."""
    if lookup.fits:
        return lookup.frame
    max_rows = (
        lookup.rows
        * get_broadcast_budget(lookup.frame.sparkSession)
        / (2 * lookup.bytes)
    )
    total_frequency = lookup.frame.agg(F.sum(frequency_col)).first()[0]
    frequent_keys = Sized.measure(
        lookup.frame.filter(F.col(frequency_col) * max_rows > total_frequency)
    )
    return frequent_keys.frame if frequent_keys.fits else frequent_keys.frame.limit(0)
