"""Test graph operators against worked examples and brute-force reference implementations."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators import thresholds
from tallyloom.operators.graph import Graph, k_core
from tallyloom.operators.graph_reports import compare_threshold_rules
from tallyloom.operators.triangles import Subgraph, heavy_hitter_triangles
from tallyloom.plans import graph as plans
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import get_checkpoint_dir
from tallyloom.sources.edge_store import EdgeStore
from tests.support import (
    get_physical_plan,
    capture_write_plans,
    collect_sorted_rows,
    read_table_rows,
)

WHEEL_EDGES = "1-2 1-4 1-5 2-3 2-4 3-4 3-6 4-5 4-6 5-6"
EDGES_WITH_DUPLICATES = "1-2 1-3 1-4 1-5 1-6 3-8 3-7 3-2 3-4 1-8 2-8 4-7 5-8 5-7 6-8 6-7 7-8 2-1 8-3 7-4 4-7 1-5"
PRISM_EDGES = "1-2 1-3 2-3 4-5 4-6 5-6 1-4 2-5 3-6"


def create_edges_df(spark, links):
    pairs = (
        [tuple(map(int, link.split("-"))) for link in links.split()]
        if isinstance(links, str)
        else links
    )
    return create_local_df(spark, pairs, "u bigint, v bigint")


def build_adjacency_sets(links):
    adjacency = defaultdict(set)
    for u, v in links:
        if None not in (u, v) and u != v:
            adjacency[u].add(v)
            adjacency[v].add(u)
    return adjacency


def find_heavy_triangles(adjacency, min_degree=0):
    heavy_nodes = {
        node for node, neighbours in adjacency.items() if len(neighbours) >= min_degree
    }
    edges = [(a, b) for a in heavy_nodes for b in adjacency[a] & heavy_nodes if a < b]
    return sorted(
        (a, b, c)
        for a, b in edges
        for c in adjacency[a] & adjacency[b] & heavy_nodes
        if b < c
    )


@pytest.fixture(params=["generated", "awkward"])
def stored_graph(request, data_root, awkward_dir):
    data_dir = awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")
    return data_dir, build_adjacency_sets(
        (row["u"], row["v"]) for row in read_table_rows(data_dir, "edge_pairs")
    )


def test_wheel_graph_wedges_and_triangles(spark, at_any_scale):
    wheel_graph = Subgraph.of(Graph.from_links(create_edges_df(spark, WHEEL_EDGES)), 3)
    expected_triangles = [(1, 2, 4), (1, 4, 5), (2, 3, 4), (3, 4, 6), (4, 5, 6)]
    assert (
        collect_sorted_rows(wheel_graph.triangles().drop("min_degree"))
        == expected_triangles
    )
    assert collect_sorted_rows(wheel_graph.wedges()) == sorted(
        [(*triangle, True) for triangle in expected_triangles] + [(1, 2, 5, False)]
    )
    closed_path_counts = Counter(
        tuple(sorted(path[:3]))
        for path in collect_sorted_rows(wheel_graph.two_hop_paths().filter("closed"))
    )
    assert closed_path_counts == dict.fromkeys(expected_triangles, 3)


def test_deduplicates_repeated_and_reversed_edges(spark):
    graph = Graph.from_links(create_edges_df(spark, EDGES_WITH_DUPLICATES))
    assert (graph.edge_count, graph.node_count) == (17, 8)
    assert collect_sorted_rows(heavy_hitter_triangles(graph)) == [(1, 3, 8), (3, 7, 8)]


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        (WHEEL_EDGES, [(3, 6, 5), (3, 1, 0), (4, 1, 0), (5, 1, 0), (10**0.5, 1, 0)]),
        (
            EDGES_WITH_DUPLICATES,
            [(4, 4, 2), (4, 4, 2), (5, 4, 2), (6, 2, 0), (17**0.5, 4, 2)],
        ),
        (PRISM_EDGES, [(3, 6, 2), (3, 0, 0), (3, 6, 2), (3, 6, 2), (3, 6, 2)]),
    ],
    ids=["wheel", "repeats", "prism"],
)
def test_threshold_rules(spark, links, expected):
    comparison_rows = collect_sorted_rows(
        compare_threshold_rules(Graph.from_links(create_edges_df(spark, links))).drop(
            "heavy_edges"
        )
    )
    assert comparison_rows == [
        (rule, *stats) for rule, stats in zip(sorted(thresholds.RULES), expected)
    ]


def test_retained_self_loop_increases_degree_without_adding_triangles(spark):
    graph = Graph.from_links(
        create_edges_df(spark, [(1, 1), (1, 2), (1, 3), (2, 3), (4, None)]),
        keep_self_loops=True,
    )
    assert graph.edge_count == 4
    assert collect_sorted_rows(graph.degrees) == [(1, 4), (2, 2), (3, 2)]
    assert collect_sorted_rows(heavy_hitter_triangles(graph)) == [(1, 2, 3)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 5), st.sampled_from([None, *range(-3, 6)])),
        min_size=15,
        max_size=60,
    )
)
def test_heavy_triangles_match_brute_force(spark, links):
    adjacency = build_adjacency_sets(links)
    threshold = math.isqrt(sum(map(len, adjacency.values())) // 2)
    triangles_df = heavy_hitter_triangles(
        Graph.from_links(create_edges_df(spark, links))
    )
    assert collect_sorted_rows(triangles_df) == find_heavy_triangles(
        adjacency, threshold
    )


def test_exact_quantile_converges_over_multiple_histogram_passes(spark, monkeypatch):
    monkeypatch.setattr(thresholds, "HISTOGRAM_BINS", 3)
    links = [(a, b) for a, b in combinations(range(1, 41), 2) if b % a == 0]
    degrees = sorted(map(len, build_adjacency_sets(links).values()))
    graph = Graph.from_links(create_edges_df(spark, links))
    for quantile, index in [(0, 0), (0.5, 19), (0.9, 35), (0.91, 36), (1, 39)]:
        assert thresholds.threshold_quantile(graph, quantile).value == degrees[index]


def test_k_core_removes_entire_dangling_path(spark):
    path_edges = [(node, node + 1) for node in range(3, 17)]
    graph = Graph.from_links(
        create_edges_df(spark, [(1, 2), (1, 3), (2, 3), *path_edges])
    )
    assert collect_sorted_rows(k_core(graph, 2)) == [(1, 2, 2), (2, 2, 2), (3, 3, 2)]
    assert collect_sorted_rows(k_core(graph, 3)) == []


def test_k_core_prunes_band_graph_in_one_pass_and_retains_one_checkpoint(
    spark, monkeypatch
):
    band_graph = Graph.from_links(
        create_edges_df(
            spark, [(a, b) for a, b in combinations(range(60), 2) if b - a <= 5]
        )
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark)) / "tallyloom"
    existing_checkpoints = set(checkpoint_dir.iterdir())
    write_plans = capture_write_plans(monkeypatch)
    assert collect_sorted_rows(k_core(band_graph, 6)) == []
    assert (
        len(write_plans),
        len(set(checkpoint_dir.iterdir()) - existing_checkpoints),
    ) == (2, 1)


def test_k_core_peak_memory_is_under_100_bytes_per_edge(spark, monkeypatch):
    graph = Graph.from_links(create_edges_df(spark, PRISM_EDGES))
    captured_udfs = []
    original_map_in_arrow = type(graph.edges).mapInArrow

    def spy_map_in_arrow(edges_df, udf, schema):
        captured_udfs.append(udf)
        return original_map_in_arrow(edges_df, udf, schema)

    monkeypatch.setattr(type(graph.edges), "mapInArrow", spy_map_in_arrow)
    k_core(graph, 2)
    src = np.arange(500_000)
    path_edges = pa.table(
        {
            "src": src,
            "dst": src + 1,
            "src_degree": (src > 0) + 1,
            "dst_degree": np.full_like(src, 2),
        }
    )
    tracemalloc.start()
    num_removed_nodes = sum(
        map(len, captured_udfs[0](iter(path_edges.to_batches(10_000))))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_removed_nodes == len(src) + 1
    assert peak_bytes < 100 * len(src)


def test_k_core_matches_brute_force_across_multiple_blocks(spark, monkeypatch):
    edges = remaining_edges = random.Random(1).sample(
        list(combinations(range(60), 2)), 120
    )
    for _ in range(60):
        core_degrees = Counter(node for edge in remaining_edges for node in edge)
        remaining_edges = [
            (a, b)
            for a, b in remaining_edges
            if min(core_degrees[a], core_degrees[b]) >= 3
        ]
    expected = sorted(
        (node, sum(node in edge for edge in edges), degree)
        for node, degree in core_degrees.items()
    )
    monkeypatch.setattr("tallyloom.operators.graph.PEELED_EDGES", 17)
    assert (
        collect_sorted_rows(k_core(Graph.from_links(create_edges_df(spark, edges)), 3))
        == expected
        != []
    )


def test_heavy_nodes_approx_scans_input_twice(spark, awkward_dir, monkeypatch):
    physical_plans = capture_write_plans(monkeypatch)
    physical_plans.append(
        get_physical_plan(plans.heavy_nodes_approx(spark, awkward_dir))
    )
    assert [plan.count(awkward_dir) for plan in physical_plans] == [1, 1, 0]


def test_edge_store_merge_is_idempotent(spark, tmp_path, at_any_scale):
    store = EdgeStore(spark, str(tmp_path))
    store.merge(create_edges_df(spark, "1-2 2-3"))
    for _ in range(2):
        store.merge(create_edges_df(spark, "2-1 3-1 1-3 4-4"))
        assert collect_sorted_rows(store.graph().edges) == [(1, 2), (1, 3), (2, 3)]
        assert collect_sorted_rows(store.graph().degrees) == [(1, 2), (2, 2), (3, 2)]
    assert collect_sorted_rows(store.graph(1).edges) == [(1, 2), (2, 3)]


def test_degree_quantile_approx_rank_error_is_within_one_percent(spark, stored_graph):
    data_dir, adjacency = stored_graph
    degrees = [len(neighbours) for neighbours in adjacency.values()]
    num_nodes, threshold, num_heavy_nodes = plans.degree_quantile_approx(
        spark, data_dir
    ).first()
    assert (num_nodes, num_heavy_nodes) == (
        len(degrees),
        sum(degree >= threshold for degree in degrees),
    )
    assert threshold in degrees
    assert sum(degree <= threshold for degree in degrees) >= math.floor(
        0.89 * num_nodes
    )
    assert num_nodes - num_heavy_nodes <= math.ceil(0.91 * num_nodes)


def test_heavy_nodes_approx_finds_nodes_well_above_threshold(
    spark, stored_graph, at_any_scale
):
    data_dir, adjacency = stored_graph
    threshold = math.sqrt(sum(map(len, adjacency.values())) / 2)
    degree_estimates = dict(plans.heavy_nodes_approx(spark, data_dir).collect())
    assert (
        degree_estimates.keys()
        >= {
            node
            for node, neighbours in adjacency.items()
            if len(neighbours) >= 1.2 * threshold
        }
        != set()
    )
    for node, estimate in degree_estimates.items():
        assert len(adjacency[node]) >= 0.8 * threshold
        assert estimate == pytest.approx(len(adjacency[node]), rel=0.05)


def test_triangle_count_approx_is_within_tolerance_and_deterministic(
    spark, stored_graph
):
    data_dir, adjacency = stored_graph
    exact_count = len(find_heavy_triangles(adjacency))
    first_estimate, second_estimate = (
        plans.triangle_count_approx(spark, data_dir).first()[0] for _ in range(2)
    )
    assert first_estimate == second_estimate
    assert abs(first_estimate - exact_count) <= 4 * math.sqrt(3 * exact_count)
