"""Corpus-wide frequency counts for each document's hashed n-grams.

One row per n-gram would make the shuffle many times larger than the text. Instead, documents are hash-partitioned
into blocks. Each block pre-aggregates its hashes and sends each bucket one row of packed 32-bit fingerprints, and
each bucket returns only those that occur at least twice. An n-gram therefore costs about five bytes, and even a hot
n-gram shared by a third of all documents reaches its bucket only once per block.

Collisions never cause undercounts. About one count in two thousand is too high, regardless of corpus size, because
two hashes in a bucket share a fingerprint; every block receives the same count.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.llm.frames import make_table_builder
from tallyloom.llm.texts import (
    BATCH_BYTES,
    pack_binary,
    batch_slices,
    run_start_mask,
    unpack_binary,
)
from tallyloom.runtime.settings import get_shuffle_partitions

CountLookup = Callable[[np.ndarray], np.ndarray]

COUNT_BATCH_BYTES = 2 * BATCH_BYTES
MESSAGE_SCHEMA = "block int, bucket int, fingerprints binary, counts binary"
HALF_WORD_BITS = np.uint64(32)


def with_corpus_counts(
    docs: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    transform_fn: Callable[[pa.RecordBatch, CountLookup], list],
    schema: str,
) -> DataFrame:
    """Count the hashes from ``hash_fn`` across all texts, then apply ``transform_fn`` to each batch with those counts.

    ``docs`` needs a ``text`` column and a unique ``key`` to partition by. Each block adds at most 255 to a count.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    min_blocks = text_bytes / COUNT_BATCH_BYTES
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        get_shuffle_partitions(docs.sparkSession),
        max(parallelism, math.ceil(min_blocks)),
    )
    num_blocks = num_partitions * max(1, math.ceil(min_blocks / num_partitions))
    build_messages = make_table_builder(MESSAGE_SCHEMA)
    build_result = make_table_builder(schema)

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> HALF_WORD_BITS) * np.uint64(num_blocks)
        ) >> HALF_WORD_BITS << HALF_WORD_BITS | hashes.astype(np.uint32)

    def count_block(block_key: tuple, rows: pa.Table) -> pa.Table:
        all_slots = np.concatenate(
            [to_slots(hash_fn(batch["text"])) for batch in _parts(rows)]
        )
        slots, counts = np.unique(all_slots, return_counts=True)
        buckets, *packed = _pack_messages(
            slots >> HALF_WORD_BITS,
            slots.astype(np.uint32),
            np.minimum(counts, 255).astype(np.uint8),
        )
        return build_messages([pa.repeat(block_key[0], len(buckets)), buckets, *packed])

    def merge_counts(bucket_key: tuple, partial_counts: pa.Table) -> pa.Table:
        source_blocks, fingerprints, counts = _unpack_messages(
            partial_counts, "block", np.uint8
        )
        group_ids = pd.factorize(fingerprints)[0]
        totals = (
            np.bincount(group_ids, counts)
            .clip(max=2**32 - 1)
            .astype(np.uint32)[group_ids]
        )
        is_repeated = totals > 1
        target_blocks, *packed = _pack_messages(
            source_blocks[is_repeated], fingerprints[is_repeated], totals[is_repeated]
        )
        return build_messages(
            [target_blocks, pa.repeat(bucket_key[0], len(target_blocks)), *packed]
        )

    def transform_block(rows: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        buckets, fingerprints, totals = _unpack_messages(
            corpus_counts, "bucket", np.uint32
        )
        repeated_slots, totals = pd.Index(
            buckets.astype(np.uint64) << HALF_WORD_BITS | fingerprints
        ), np.append(totals, 1)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            return totals[repeated_slots.get_indexer(to_slots(hashes))]

        return pa.concat_tables(
            build_result(transform_fn(batch, lookup_counts)) for batch in _parts(rows)
        )

    def group_evenly(df: DataFrame, group_col: str) -> GroupedData:
        """Spread groups evenly over partitions. Hash-partitioning a few large groups would triple some tasks' load."""
        return df.repartitionById(num_partitions, group_col).groupBy(group_col)

    docs_by_block = group_evenly(
        docs.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks)).cast("int")
        ),
        "block",
    )
    corpus_counts = group_evenly(
        docs_by_block.applyInArrow(count_block, MESSAGE_SCHEMA), "bucket"
    ).applyInArrow(merge_counts, MESSAGE_SCHEMA)
    return docs_by_block.cogroup(group_evenly(corpus_counts, "block")).applyInArrow(
        transform_block, schema
    )


def _parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in table.to_batches()
        for row_slice in batch_slices(batch["text"], BATCH_BYTES // 4)
    )


def _pack_messages(
    destinations: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
) -> list:
    """Pack each run of equal ``destinations`` into one row of destination, fingerprints and counts."""
    offsets = np.append(np.flatnonzero(run_start_mask(destinations)), len(destinations))
    return [
        destinations[offsets[:-1]],
        pack_binary(fingerprints, offsets),
        pack_binary(counts, offsets),
    ]


def _unpack_messages(
    messages: pa.Table, source_col: str, count_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints, offsets = unpack_binary(messages["fingerprints"], np.uint32)
    counts, _ = unpack_binary(messages["counts"], count_dtype)
    return (
        np.repeat(messages[source_col].to_numpy(), np.diff(offsets)),
        fingerprints,
        counts,
    )
