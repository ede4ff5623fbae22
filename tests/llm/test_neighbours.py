import math

import numpy as np
import pytest

from tallyloom.llm import bit_codes, plans
from tallyloom.llm.neighbours import build_index, search
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results, vectors):
    """Return the mean recall@10 against exact search. Also validate every score and rank."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    hits = []
    for query_id in ids[ids % 100 == 0]:
        distances = dict(
            zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1), strict=True)
        )
        del distances[query_id]
        _, ranks, neighbours, scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[neighbour] for neighbour in neighbours], rel=1e-12
        )
        hits.append(
            len(
                set(neighbours)
                & set(
                    sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
                        :10
                    ]
                )
            )
        )
    return np.mean(hits) / 10


def test_error_bounds_hold_and_prune_most_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 200))
    queries = rng.normal(size=(10, 200))
    rotate = bit_codes.random_rotation(200, 1)
    codes = bit_codes.encode(vectors, rotate)
    assert codes.bits.shape == (4000, 256 // 8)
    n_candidates = 0
    for query, estimates, error_bounds in zip(
        queries, *bit_codes.DistanceEstimator(codes, rotate, 2.5)(queries), strict=True
    ):
        errors = estimates - bit_codes.euclidean_distances(query, vectors) ** 2
        assert (np.abs(errors) <= error_bounds).mean() > 0.97 and abs(
            errors.mean()
        ) < 0.05 * error_bounds.mean()
        n_candidates += len(
            bit_codes.select_candidates(query, vectors, estimates, error_bounds, 10)
        )
    assert n_candidates < 0.15 * len(queries) * len(vectors)


def test_recall_across_many_shards_with_clustered_and_skewed_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(1500, 24))
        + 8 * rng.normal(size=(5, 24))[rng.integers(5, size=1500)]
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_local_df(spark, vectors.items(), VECTOR_SCHEMA)
    neighbours_df = search(
        build_index(vectors_df, tile_values=6000),
        vectors_df.filter("vec_id % 100 = 0"),
        tile_values=100,
    )
    assert compute_recall(collect_sorted_rows(neighbours_df), vectors) >= 0.95


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (7, [1, 1]),
        (5, [1, -1]),
        (9, [1, 0]),
        (3, [4, 4]),
        (3, [4, 4]),
    ]
    rows += [(100, [1, 2, 3]), (None, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, -math.inf],
    ]
    rows += [(200 + 100 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "vector", "score", "shard"
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 9, 0),
        (0, 2, 5, 1),
        (0, 3, 7, 1),
        (0, 4, 3, 5),
        (0, 5, 3, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []


def test_nearest_neighbours_plan(spark, data_root):
    data_dir = data_root / "sf0.1"
    neighbours_df = plans.nearest_neighbours(spark, data_dir)
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    assert compute_recall(collect_sorted_rows(neighbours_df), vectors) >= 0.95
