"""Undirected graphs stored as edge lists: canonicalization, degrees, induced subgraphs and the k-core."""

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import Sized, lookup_join
from tallyloom.operators.ranking import with_position
from tallyloom.runtime.storage import materialize, materialize_with_totals, release

# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8%.
SKETCH_BITS = 14
# Within one k-core iteration, removals only cascade among nodes whose degree is below this multiple of k.
AT_RISK_DEGREE_FACTOR = 4
# Number of edges that a task peels per block.
PEELED_EDGES = 500_000


def _order_endpoints(
    raw_edges: DataFrame, u: str, v: str, keep_self_loops: bool = False
) -> DataFrame:
    valid_edges = (
        raw_edges.dropna(subset=[u, v])
        if keep_self_loops
        else raw_edges.filter(F.col(u) != F.col(v))
    )
    return valid_edges.select(
        F.least(u, v).alias("src"),
        F.greatest(u, v).alias("dst"),
        F.col(u).alias("origin"),
    )


def canonical_edges(
    raw_edges: DataFrame, u: str = "u", v: str = "v", keep_self_loops: bool = False
) -> DataFrame:
    """Deduplicate undirected edges into ``src, dst`` rows, smaller id first. Edges with a null endpoint are dropped."""
    return (
        _order_endpoints(raw_edges, u, v, keep_self_loops)
        .select("src", "dst")
        .distinct()
    )


def edge_multiplicities(raw_edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Return each canonical edge with ``n_rows``, its number of input rows in either direction."""
    return (
        _order_endpoints(raw_edges, u, v)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_rows"))
    )


def symmetrize_edges(raw_edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Return every edge in both directions, with ``observed`` true if that direction occurs in the input."""
    return (
        _order_endpoints(raw_edges, u, v)
        .groupBy("src", "dst")
        .agg(
            F.expr("bool_or(origin = src) AS upward"),
            F.expr("bool_or(origin = dst) AS downward"),
        )
        .selectExpr(
            "stack(2, src, dst, upward, dst, src, downward) AS (src, dst, observed)"
        )
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Return two ``node, neighbour`` rows per edge, one for each direction."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")


def node_degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and the number of edges in which it is the ``src`` and the ``dst``."""
    return (
        edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_src)")
        .groupBy("node")
        .agg(F.count_if("is_src").alias("src_count"), F.count("*").alias("degree"))
        .selectExpr("node", "src_count", "degree - src_count AS dst_count", "degree")
    )


@dataclass(frozen=True)
class Graph:
    """Canonical ``edges`` and ``degrees`` (``node, degree``), both materialized so that they are cheap to reuse."""

    edges: DataFrame
    degrees: DataFrame
    edge_count: int
    node_count: int

    @classmethod
    def from_links(
        cls,
        raw_edges: DataFrame,
        u: str = "u",
        v: str = "v",
        keep_self_loops: bool = False,
    ) -> "Graph":
        """Build a graph from raw edges. A retained self-loop counts as one edge and adds two to its node's degree."""
        return cls.from_edges(
            materialize(canonical_edges(raw_edges, u, v, keep_self_loops))
        )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from canonical edges that are already materialized."""
        degrees, totals = materialize_with_totals(
            node_degrees(edges).select("node", "degree"),
            nodes=F.count("*"),
            ends=F.sum("degree"),
        )
        return cls(edges, degrees, (totals["ends"] or 0) // 2, totals["nodes"])

    def heavy_nodes(self, min_degree: int) -> Sized:
        """Return nodes with degree >= ``min_degree``. Degrees sum to 2m, so there are at most 2m / ``min_degree``.

        An exact count is only run if that upper bound is too large to allow a broadcast.
        """
        max_nodes = min(self.node_count, 2 * self.edge_count // max(min_degree, 1))
        nodes = Sized.at_most(
            self.degrees.filter(F.col("degree") >= min_degree), max_nodes
        )
        return nodes if nodes.fits else Sized.at_most(nodes.frame, nodes.frame.count())


def induced_subgraph(graph: Graph, nodes: Sized) -> DataFrame:
    """Return edges with both endpoints in ``nodes`` (``node, degree``), adding ``src_degree`` and ``dst_degree``."""
    edges = graph.edges.filter("src < dst")
    for endpoint in ("src", "dst"):
        lookup = replace(
            nodes,
            frame=nodes.frame.selectExpr(
                f"node AS {endpoint}", f"degree AS {endpoint}_degree"
            ),
        )
        edges = lookup_join(edges, lookup, endpoint, uses=graph.degrees)
    return edges.select("src", "dst", "src_degree", "dst_degree")


def degree_ranking(graph: Graph, min_degree: int) -> DataFrame:
    """Sort and rank all nodes from 1 by descending degree, then by id, and flag the heavy nodes."""
    flagged_nodes = graph.degrees.withColumn("is_heavy", F.col("degree") >= min_degree)
    return with_position(
        flagged_nodes, [F.desc("degree"), "node"], name="rank", start=1
    )


def k_core(graph: Graph, k: int) -> DataFrame:
    """Return ``node, degree, core_degree`` for the k-core, the largest subgraph with all degrees at least ``k``.

    Each iteration removes the nodes known to drop below ``k`` and decrements the degrees of their remaining
    neighbours, until convergence. An iteration rewrites only the node table; the edge table is pruned whenever
    three quarters of its edges have been removed.
    """
    nodes = graph.degrees.withColumn("core_degree", F.col("degree"))
    node_count = graph.node_count
    below_k_count = node_count
    stored_endpoint_count = 2 * graph.edge_count
    to_release = []
    while below_k_count:
        to_remove = Sized.measure(
            _find_nodes_to_peel(graph, Sized.at_most(nodes, node_count), k)
        )
        decrements = lookup_join(
            neighbours(graph.edges), to_remove, "node", "left_semi", uses=graph.degrees
        ).selectExpr("neighbour AS node", "NULL AS degree", "-1L AS core_degree")
        remaining_nodes = (
            nodes.join(to_remove.frame, "node", "left_anti")
            .unionByName(decrements)
            .groupBy("node")
            .agg(
                F.max("degree").alias("degree"),
                F.sum("core_degree").alias("core_degree"),
            )
            .filter("degree IS NOT NULL")
        )
        next_nodes, totals = materialize_with_totals(
            remaining_nodes,
            weak=F.count_if(F.col("core_degree") < k),
            nodes=F.count("*"),
            ends=F.sum("core_degree"),
        )
        release(nodes, to_remove.frame)
        nodes = next_nodes
        node_count = totals["nodes"]
        below_k_count = totals["weak"]
        if below_k_count and 4 * totals["ends"] < stored_endpoint_count:
            edges = materialize(
                induced_subgraph(graph, Sized.at_most(nodes, node_count)).select(
                    "src", "dst"
                )
            )
            release(*to_release)
            graph = replace(graph, edges=edges)
            stored_endpoint_count = totals["ends"]
            to_release = [edges]
    release(*to_release)
    return nodes


def _find_nodes_to_peel(graph: Graph, nodes: Sized, k: int) -> DataFrame:
    """Return nodes with ``core_degree`` below ``k``, plus those found to drop below it as removals cascade.

    Each task peels one range partition of edges to a fixed point. It cannot see decrements from other edges, so it
    may miss nodes but never removes too many. A chain of adjacent ids is removed in one iteration, whatever its length.
    """
    at_risk = nodes.frame.filter(
        F.col("core_degree") < AT_RISK_DEGREE_FACTOR * k
    ).selectExpr("node", "core_degree AS degree")
    edges = induced_subgraph(graph, replace(nodes, frame=at_risk))

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for endpoints, degrees in _iter_edge_batches(batches, PEELED_EDGES):
            yield pa.record_batch({"node": _peel_block(endpoints, degrees, k)})

    peeled_nodes = edges.orderBy("src", "dst").mapInArrow(peel_partition, "node bigint")
    return (
        at_risk.filter(F.col("degree") < k)
        .select("node")
        .union(peeled_nodes)
        .distinct()
    )


def _iter_edge_batches(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield interleaved endpoints and their degrees, ``block_size`` edges at a time. Buffers are reused across blocks."""
    endpoints, degrees = (
        np.empty((block_size, 2), dtype) for dtype in (np.int64, np.int32)
    )
    offset = 0
    for batch in batches:
        while num_rows := min(len(batch), block_size - offset):
            for target, column in zip(
                (*endpoints.T, *degrees.T), batch[:num_rows].columns, strict=True
            ):
                target[offset : offset + num_rows] = column.to_numpy()
            batch = batch[num_rows:]
            offset = (offset + num_rows) % block_size
            if not offset:
                yield endpoints.ravel(), degrees.ravel()
    if offset:
        yield endpoints[:offset].ravel(), degrees[:offset].ravel()


def _peel_block(endpoints: np.ndarray, degrees: np.ndarray, k: int) -> np.ndarray:
    """Return the nodes with degree below ``k`` after removals cascade through one block. Sorts ``endpoints`` in place."""
    order = np.argsort(endpoints).astype(np.int32)
    endpoints.sort()
    offsets = np.flatnonzero(np.r_[True, endpoints[1:] != endpoints[:-1], True]).astype(
        np.int32
    )
    node_indices = np.empty_like(order)
    node_indices[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    remaining_degrees = degrees[order[offsets[:-1]]]
    removal_queue = array("q", np.flatnonzero(remaining_degrees < k))

    # The indices of an edge's endpoints differ only in the lowest bit. Scalar reads are faster on memoryviews than arrays.
    order ^= 1
    adjacency, adjacency_offsets, remaining_degrees = map(
        memoryview, (node_indices[order], offsets, remaining_degrees)
    )
    for node in removal_queue:
        for neighbour in adjacency[
            adjacency_offsets[node] : adjacency_offsets[node + 1]
        ]:
            remaining_degrees[neighbour] -= 1
            if remaining_degrees[neighbour] == k - 1:
                removal_queue.append(neighbour)
    return endpoints[offsets[np.asarray(removal_queue)]]


def estimate_heavy_nodes(raw_edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """Return ``node, est_degree`` for nodes whose estimated degree is at least the square root of the edge count.

    The input is scanned twice and never deduplicated. A node's raw edge count bounds its degree, and n nodes have at
    least n / 2 edges, which leaves few candidates. Each gets a HyperLogLog sketch of its edges, all other nodes share
    one, and their union estimates the edge count. Estimates vary slightly with input order and partitioning.
    """
    endpoints = _order_endpoints(raw_edges, u, v).selectExpr(
        "explode(array(src, dst)) AS node", "xxhash64(src, dst) AS edge"
    )
    counts, totals = materialize_with_totals(
        endpoints.groupBy("node").count(), nodes=F.count("*"), ends=F.sum("count")
    )
    min_count = max(1, math.isqrt(totals["nodes"] // 2))
    candidates = counts.filter(F.col("count") >= min_count).selectExpr(
        "node", "node AS candidate"
    )
    sketch = F.hll_sketch_agg("edge", SKETCH_BITS).alias("sketch")
    joined_df = lookup_join(
        endpoints,
        Sized.at_most(candidates, (totals["ends"] or 0) // min_count),
        "node",
        "left",
        counts,
    )
    sketches = materialize(joined_df.groupBy("candidate").agg(sketch))
    release(counts)
    edge_estimate = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]
    estimates = sketches.select(
        F.col("candidate").alias("node"),
        F.hll_sketch_estimate("sketch").alias("est_degree"),
    )
    return estimates.filter(
        F.isnotnull("node") & (F.col("est_degree") >= math.sqrt(edge_estimate))
    )
