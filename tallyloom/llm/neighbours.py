"""Approximate nearest neighbour search using binary quantization, with candidates reranked by exact distance.

The index is a table with one row per shard of vectors. Each (shard, query batch) pair is processed as a tile of
bounded size, and only each tile's top k results per query are shuffled. Rows are hash-partitioned by row identity,
so duplicate vectors, and even duplicate rows, do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.llm import bit_codes
from tallyloom.llm.frames import store, make_table_builder
from tallyloom.llm.identity import with_row_identity
from tallyloom.operators.ranking import top_k

# Target total number of vector elements in one index shard or query batch.
TILE_VALUES = 2**20
ESTIMATES_PER_BATCH = 2**20
SHARD_SCHEMA = (
    "dimensions int, shard int, ids array<bigint>, vectors array<double>, "
    "centre array<double>, bits binary, lengths array<double>, alignments array<double>"
)
NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """The shard table, the number of shards per vector dimensionality, and the random rotation seed."""

    frame: DataFrame
    shards: int
    seed: int


def build_index(
    df: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    seed: int = DEFAULT_SEED,
    tile_values: int = TILE_VALUES,
) -> VectorIndex:
    """Build a sharded index of quantized vectors. Each shard is centred on its own mean, so no training is needed.

    A row is skipped if its integer key is null, or if its vector is null, empty, all zeros or contains a null, NaN
    or infinite value. Duplicate rows are indexed separately.
    """
    vectors_df = _select_vectors(df, vector, key)
    num_shards = _parts(vectors_df, tile_values)
    valid_df = _filter_valid_vectors(
        with_row_identity(vectors_df, "identity", "id", "vector")
    )
    sharded_df = valid_df.withColumn(
        "shard", _hash_bucket("identity", num_shards)
    ).drop("identity")
    build_table = make_table_builder(SHARD_SCHEMA)

    def encode_shard(group_key: tuple, rows: pa.Table) -> pa.Table:
        dimensions, shard = (part.as_py() for part in group_key)
        ids, vectors = _to_ids_and_matrix(rows, dimensions)
        centroid, bits, norms, alignments = bit_codes.encode(
            vectors, bit_codes.random_rotation(dimensions, seed)
        )
        fields = [
            dimensions,
            shard,
            ids,
            vectors.ravel(),
            centroid,
            bits.tobytes(),
            norms,
            alignments,
        ]
        return build_table([[field] for field in fields])

    return VectorIndex(
        store(
            sharded_df.groupBy("dimensions", "shard").applyInArrow(
                encode_shard, SHARD_SCHEMA
            )
        ),
        num_shards,
        seed,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.5,
    vector: str = "embedding",
    key: str = "vec_id",
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance. Ranks start at 1, and ties go to the smaller id. A candidate is pruned
    only if its estimated distance exceeds the cutoff by more than ``confidence`` standard errors. A query excludes
    its own id and vectors of another dimensionality, and returns all remaining vectors if there are fewer than
    ``k``. Queries that :func:`build_index` would skip produce no rows, nor does empty input. Queries are
    deduplicated by id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors_df = _select_vectors(queries, vector, key)
    num_batches = _parts(vectors_df, tile_values)
    deduped_df = (
        _filter_valid_vectors(vectors_df)
        .groupBy("id", _hash_bucket("id", num_batches).alias("batch"))
        .agg(F.min("vector").alias("vector"))
    )
    probes_df = deduped_df.select(
        "*",
        F.size("vector").alias("dimensions"),
        _explode_range(index.shards).alias("shard"),
    )
    shards_df = index.frame.withColumn("batch", _explode_range(num_batches))
    build_table = make_table_builder(NEIGHBOUR_SCHEMA)
    seed = index.seed

    def search_tile(shard: pa.Table, batch: pa.Table) -> pa.Table:
        results = (
            list(_search_shard(shard, batch, k, confidence, seed))
            if len(shard) and len(batch)
            else []
        )
        return build_table(
            [np.concatenate(column) for column in zip(*results)] or [[], [], []]
        )

    tile_keys = ["dimensions", "shard", "batch"]
    results_df = (
        shards_df.groupBy(*tile_keys)
        .cogroup(probes_df.groupBy(*tile_keys))
        .applyInArrow(search_tile, NEIGHBOUR_SCHEMA)
    )
    return top_k(results_df, k, ["score", "vec_id"], ["query_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_vectors(df: DataFrame, vector: str, key: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    return vectors_df.filter("id IS NOT NULL AND vector IS NOT NULL").withColumn(
        "dimensions", F.size("vector")
    )


def _parts(vectors_df: DataFrame, tile_values: int) -> int:
    return math.ceil(
        (vectors_df.agg(F.sum("dimensions")).first()[0] or 1) / tile_values
    )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    # Spark orders NaN above all other numbers, so the infinity check also rejects NaN.
    max_abs = F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))
    return vectors_df.filter(
        (max_abs > 0) & (max_abs < math.inf) & ~F.exists("vector", F.isnull)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_ids_and_matrix(
    rows: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("id")
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.astype(np.float64).reshape(-1, dimensions)


def _search_shard(
    shard: pa.Table, batch: pa.Table, k: int, confidence: float, seed: int
) -> Iterator[tuple]:
    """Yield (query ids, vector ids, distances) arrays for each query's top ``k`` matches in one shard."""
    ids, vectors, centroid, norms, alignments = (
        shard[name][0].values.to_numpy()
        for name in ("ids", "vectors", "centre", "lengths", "alignments")
    )
    vectors = vectors.reshape(len(ids), -1)
    bits = np.frombuffer(shard["bits"][0].as_py(), np.uint8).reshape(len(ids), -1)
    codes = bit_codes.BinaryCodes(centroid, bits, norms, alignments)
    estimator = bit_codes.DistanceEstimator(
        codes, bit_codes.random_rotation(len(centroid), seed), confidence
    )

    query_ids, queries = _to_ids_and_matrix(batch, len(centroid))
    for chunk in np.array_split(
        np.arange(len(queries)),
        math.ceil(len(queries) * len(ids) / ESTIMATES_PER_BATCH),
    ):
        for query_id, query, estimates, errors in zip(
            query_ids[chunk], queries[chunk], *estimator(queries[chunk])
        ):
            candidates = bit_codes.select_candidates(
                query, vectors, np.where(ids == query_id, np.inf, estimates), errors, k
            )
            distances = bit_codes.euclidean_distances(query, vectors[candidates])
            nearest = np.lexsort([ids[candidates], distances])[:k]
            yield np.full(len(nearest), query_id), ids[candidates[nearest]], distances[
                nearest
            ]
