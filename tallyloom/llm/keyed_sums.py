"""Per-document sums of values looked up by key in a corpus-sized table.

Keys such as words follow Zipf's law, so broadcasting the most frequent ones, up to the broadcast budget, resolves
nearly every occurrence map-side and keeps hot keys out of the shuffle. Only the per-document counts of the
remaining rare keys are joined to the table. Texts are never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import map_batches, sql_type, store, text_or_empty
from tallyloom.llm.texts import BATCH_BYTES, segment_sums
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.settings import get_broadcast_budget

# Resolution of the log-scale frequency histogram used to choose the hot key cutoff.
LEVELS_PER_DOUBLING = 32


@dataclass(frozen=True)
class KeyExtractor:
    """Key extraction settings. ``split`` maps a batch of texts to a flat array of keys and per-text offsets."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    key_type: str
    block_bytes: int = BATCH_BYTES


@dataclass(frozen=True)
class KeyTable:
    """A lookup table with one row per ``key`` in a corpus, holding its frequency ``n`` and numeric value columns."""

    splitter: KeyExtractor
    frame: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the columns to be summed."""
        return [name for name in self.frame.columns if name not in ("key", "n")]


def count_keys(
    docs: DataFrame, text: str, extractor: KeyExtractor, condition: Column | None = None
) -> DataFrame:
    """Count each ``key`` overall (``n``) and, if ``condition`` is given, in the matching rows (``n_marked``)."""
    count_cols = ["n"] if condition is None else ["n", "n_marked"]

    def count_batch(batch: pa.RecordBatch) -> list:
        keys, offsets = extractor.split(batch["text"])
        distinct_keys, codes = _dictionary_encode(keys)
        code_arrays = [codes]
        if "n_marked" in count_cols:
            code_arrays.append(
                codes[
                    np.repeat(
                        batch["marked"].to_numpy(zero_copy_only=False), np.diff(offsets)
                    )
                ]
            )
        return [
            distinct_keys,
            *(
                np.bincount(array, minlength=len(distinct_keys))
                for array in code_arrays
            ),
        ]

    flag_cols = (
        []
        if condition is None
        else [F.coalesce(condition, F.lit(False)).alias("marked")]
    )
    rows = repartition_small_scan(
        docs.select(text_or_empty(text).alias("text"), *flag_cols)
    )
    schema = ", ".join(
        [f"key {extractor.key_type}", *(f"{name} bigint" for name in count_cols)]
    )
    counts = map_batches(rows, count_batch, schema, extractor.block_bytes)
    return counts.groupBy("key").agg(*(F.sum(name).alias(name) for name in count_cols))


def sum_per_document(
    docs: DataFrame, text: str, tables: list[KeyTable], keep_cols: list[Column | str]
) -> DataFrame:
    """Return ``keep_cols`` for each document, plus each value column of ``tables`` summed over the document's keys."""
    extractors = [table.splitter for table in tables]
    hot_tables = docs.sparkSession.sparkContext.broadcast(
        [_collect_hot_keys(table) for table in tables]
    )
    rows = repartition_small_scan(
        docs.select(
            F.struct(*keep_cols).alias("kept"), text_or_empty(text).alias("text")
        )
    )

    def sum_batch(batch: pa.RecordBatch) -> list:
        results = (
            _sum_hot_keys(*ext.split(batch["text"]), hot)
            for ext, hot in zip(extractors, hot_tables.value)
        )
        return [batch["kept"], *(column for result in results for column in result)]

    fields = [f"kept {sql_type(rows, 'kept')}"]
    for i, table in enumerate(tables):
        fields += [f"{name} {sql_type(table.frame, name)}" for name in table.values]
        fields.append(
            f"rare_{i} array<struct<key: {table.splitter.key_type}, uses: int>>"
        )
    partial_sums = map_batches(
        rows, sum_batch, ", ".join(fields), min(ext.block_bytes for ext in extractors)
    )
    partial_sums = store(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )

    value_cols = [name for table in tables for name in table.values]
    joined = partial_sums.select("row", "kept", *value_cols)
    for i, table in enumerate(tables):
        rare_keys = partial_sums.select("row", F.inline(f"rare_{i}")).join(
            table.frame, "key"
        )
        products = rare_keys.select(
            "row", *((F.col("uses") * F.col(name)).alias(name) for name in table.values)
        )
        rare_sums = products.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in table.values)
        )
        joined = joined.join(rare_sums, "row", "left")
    return joined.select(
        "kept.*",
        *(
            (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name)
            for name in value_cols
        ),
    )


def _collect_hot_keys(table: KeyTable) -> pa.Table:
    """Collect the most frequent keys and their values, keeping their measured size within the broadcast budget."""
    key_bytes = (
        F.lit(8) if table.splitter.key_type == "bigint" else F.octet_length("key") + 4
    )
    tie_breaker = F.pmod(F.xxhash64("key"), F.lit(1024)) / 1024
    level = F.floor(LEVELS_PER_DOUBLING * F.log2(F.col("n") + tie_breaker))
    # Counts are below 2**63, so at most about 2,000 levels are collected to the driver.
    sizes = sorted(
        table.frame.groupBy(level)
        .agg(F.sum(key_bytes + 8 * len(table.values)))
        .collect(),
        reverse=True,
    )
    budget = get_broadcast_budget(table.frame.sparkSession)
    selected = [
        row[0]
        for row, total in zip(sizes, accumulate(row[1] for row in sizes))
        if total <= budget
    ]
    return (
        table.frame.where(level >= selected[-1] if selected else F.lit(False))
        .drop("n")
        .toArrow()
        .combine_chunks()
    )


def _sum_hot_keys(keys: pa.Array, offsets: np.ndarray, hot_table: pa.Table) -> list:
    """Return per-text sums over the keys in ``hot_table``, followed by each text's remaining keys and their counts."""
    distinct_keys, codes = _dictionary_encode(keys)
    indices = pc.index_in(hot_table["key"], distinct_keys)
    matched = hot_table.drop_columns("key").filter(indices.is_valid())
    indices = indices.drop_null().to_numpy()
    sums = []
    for column in matched.columns:
        values = np.zeros(len(distinct_keys), column.type.to_pandas_dtype())
        values[indices] = column.to_numpy()
        sums.append(segment_sums(values[codes], offsets))

    is_rare = np.ones(len(distinct_keys), bool)
    is_rare[indices] = False
    pos = np.flatnonzero(is_rare[codes])
    pairs, counts = np.unique(
        (np.searchsorted(offsets, pos, "right") - 1) << 32 | codes[pos],
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [distinct_keys.take(pairs & 0xFFFFFFFF), counts.astype(np.int32)],
        ["key", "uses"],
    )
    return [
        *sums,
        pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(len(offsets))), entries
        ),
    ]


def _dictionary_encode(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = keys.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
