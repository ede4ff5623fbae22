"""Heavy-hitter and triangle plans for the graphs in ``edge_pairs`` and ``edge_lines``.

A graph's edges are its deduplicated undirected links, excluding null endpoints and self-loops. Unless stated
otherwise, a node is heavy if its degree is at least floor(sqrt(m)), where m is the number of edges.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs.edge_merge import merge_and_compare
from tallyloom.jobs.triangles import (
    list_triangles,
    list_triangles_csv,
    list_triangles_strict,
)
from tallyloom.operators import graph as graphs
from tallyloom.operators import graph_reports, triangles
from tallyloom.operators.graph import Graph
from tallyloom.operators.thresholds import (
    threshold_mean_stddev,
    threshold_quantile,
    threshold_sqrt,
)
from tallyloom.operators.triangles import Subgraph, heavy_hitter_triangles
from tallyloom.plans.files import run_on_lines
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.edge_lists import parse_edge_lines, write_stages
from tallyloom.sources.edge_store import EdgeStore
from tallyloom.sources.tables import read_table

MERGE_CUTOFF = datetime(2025, 3, 21, tzinfo=UTC)


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_pairs")


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_links(_read_links(spark, data_dir))


def _load_heavy_subgraph(spark: SparkSession, data_dir: str) -> Subgraph:
    graph = _load_graph(spark, data_dir)
    return Subgraph.of(graph, threshold_sqrt(graph).min_degree)


def heavy_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy triangles in loosely formatted edge-list files and write them with a full report."""
    return run_on_lines(list_triangles, spark, data_dir, "edge_lines")


def heavy_triangles_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read space-delimited files and find triangles among nodes with degree strictly above the threshold."""
    return run_on_lines(list_triangles_strict, spark, data_dir, "edge_lines")


def heavy_triangles_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles among nodes with degree at least the unrounded sqrt(m) and write them as CSV."""
    return run_on_lines(list_triangles_csv, spark, data_dir, "edge_lines")


def edge_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each edge-list line into a pair of node ids or a rejection reason."""
    return parse_edge_lines(read_table(spark, data_dir, "edge_lines")).drop("line")


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links into one row per undirected edge, with its source row count."""
    return graphs.edge_multiplicities(_read_links(spark, data_dir))


def symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions, flagging the directions present in the input."""
    return graphs.symmetrize_edges(_read_links(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's neighbours with a larger id, with a smaller id, and in total."""
    return graphs.node_degrees(graphs.canonical_edges(_read_links(spark, data_dir)))


def degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nodes by descending degree and flag the heavy nodes."""
    graph = _load_graph(spark, data_dir)
    return graphs.degree_ranking(graph, threshold_sqrt(graph).min_degree)


def heavy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between two heavy nodes."""
    graph = _load_graph(spark, data_dir)
    heavy_nodes = graph.heavy_nodes(threshold_sqrt(graph).min_degree)
    return graphs.induced_subgraph(graph, heavy_nodes).select("src", "dst")


def heavy_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wedges (candidate triangles) among heavy nodes, flagging the closed ones."""
    return _load_heavy_subgraph(spark, data_dir).wedges()


def heavy_two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hop paths among heavy nodes, flagging those with adjacent endpoints."""
    return _load_heavy_subgraph(spark, data_dir).two_hop_paths()


def heavy_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles whose three nodes are all heavy."""
    return heavy_hitter_triangles(_load_graph(spark, data_dir))


def heavy_triangles_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles among nodes with degree at least floor(mean + standard deviation)."""
    return heavy_hitter_triangles(_load_graph(spark, data_dir), threshold_mean_stddev)


def heavy_triangles_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles among nodes with degree at or above the 90th percentile."""
    return heavy_hitter_triangles(_load_graph(spark, data_dir), threshold_quantile)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge, heavy node and heavy triangle counts, with the degree threshold."""
    subgraph = _load_heavy_subgraph(spark, data_dir)
    return graph_reports.graph_summary(
        subgraph, threshold_sqrt(subgraph.graph), subgraph.triangles().count()
    )


def triangle_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered rows of each analysis stage and write them as a text report."""
    trace_df = graph_reports.triangle_trace(_load_heavy_subgraph(spark, data_dir))
    write_stages(trace_df, new_scratch_path(spark, "triangle_trace"))
    return trace_df


def threshold_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heavy node, edge and triangle counts across the heavy-hitter threshold rules."""
    return graph_reports.compare_threshold_rules(_load_graph(spark, data_dir))


def node_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and heavy triangles per node in the full graph."""
    graph = _load_graph(spark, data_dir)
    return triangles.node_triangle_counts(graph, threshold_sqrt(graph).min_degree)


def heavy_triangles_after_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = MERGE_CUTOFF
) -> DataFrame:
    """Store the links seen before ``cutoff``, merge in all others, and compare the heavy triangles."""
    links_df = _read_links(spark, data_dir)
    is_before_cutoff = F.coalesce(F.col("seen_at") < cutoff, F.lit(False))
    store = EdgeStore(spark, new_scratch_path(spark, "edges"))
    store.merge(links_df.filter(is_before_cutoff))
    return merge_and_compare(store, links_df.filter(~is_before_cutoff))


def degree_core(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return the k-core: the largest set of nodes that each have at least ``k`` neighbours within the set."""
    return graphs.k_core(_load_graph(spark, data_dir), k)


def degree_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 90th-percentile degree, with exact counts of all nodes and those at or above it."""
    graph = _load_graph(spark, data_dir)
    threshold = threshold_quantile(graph, rel_error=0.001).min_degree
    return graph.degrees.selectExpr(
        "count(*) AS nodes",
        f"IF(count(*) > 0, {threshold}L, NULL) AS threshold",
        f"count_if(degree >= {threshold}) AS heavy_nodes",
    )


def heavy_nodes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy nodes and their degrees without deduplicating the links."""
    return graphs.estimate_heavy_nodes(_read_links(spark, data_dir))


def triangle_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic estimate of the triangle count in the full graph."""
    estimate = Subgraph.of(_load_graph(spark, data_dir)).estimate_triangle_count()
    return create_local_df(spark, [(estimate,)], "est_triangles bigint")
