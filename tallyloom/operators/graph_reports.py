"""Summaries and audit listings of a heavy-hitter analysis."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.datasets import concat_datasets
from tallyloom.operators.graph import Graph
from tallyloom.operators.ranking import with_position
from tallyloom.operators.thresholds import RULES, ThresholdRule, Threshold
from tallyloom.operators.triangles import Subgraph
from tallyloom.runtime.parallel import run_concurrently
from tallyloom.runtime.storage import materialize

ITEM_TYPES = ("nodes", "edges", "triangles")


def graph_summary(
    subgraph: Subgraph, threshold: Threshold, triangle_count: int
) -> DataFrame:
    """Return a one-row summary: ``edges`` in the full graph, ``threshold``, ``heavy_nodes`` and ``heavy_triangles``."""
    return subgraph.nodes.frame.agg(
        F.lit(subgraph.graph.edge_count).cast("bigint").alias("edges"),
        F.lit(threshold.value)
        .cast("bigint" if isinstance(threshold.value, int) else "double")
        .alias("threshold"),
        F.count("*").alias("heavy_nodes"),
        F.lit(triangle_count).cast("bigint").alias("heavy_triangles"),
    )


def compare_threshold_rules(
    graph: Graph, rules: Mapping[str, ThresholdRule] = RULES
) -> DataFrame:
    """Return the ``threshold`` and the heavy node, edge and triangle counts for each ``rule``.

    Triangles are enumerated only once, at the lowest threshold. An item is heavy under a stricter rule
    if the minimum degree of its nodes also meets that rule's threshold.
    """
    thresholds = {name: rule(graph) for name, rule in rules.items()}
    largest_subgraph = Subgraph.of(
        graph, min(threshold.min_degree for threshold in thresholds.values())
    )
    items_df = (
        graph.degrees.selectExpr("'nodes' AS kind", "degree AS min_degree")
        .union(
            largest_subgraph.edges.frame.selectExpr(
                "'edges'", "least(src_degree, dst_degree)"
            )
        )
        .union(largest_subgraph.triangles().selectExpr("'triangles'", "min_degree"))
    )
    rule_results = [
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(float(threshold.value)).alias("threshold"),
            F.expr(f"min_degree >= {threshold.min_degree} AS heavy"),
        )
        for name, threshold in thresholds.items()
    ]
    return (
        items_df.groupBy("kind", "min_degree")
        .count()
        .select("kind", "count", F.inline(F.array(*rule_results)))
        .groupBy("rule", "threshold")
        .agg(
            *(
                F.expr(f"sum(IF(heavy AND kind = '{kind}', count, 0)) AS heavy_{kind}")
                for kind in ITEM_TYPES
            )
        )
    )


def build_stage_listing(subgraph: Subgraph, wedges: DataFrame) -> DataFrame:
    """List the edges, heavy nodes, heavy edges, candidates and triangles as ``stage, a, b, c``, sorted per stage.

    Sorting scans its input twice, so the subgraph's ``wedges`` should be materialized.
    """
    return _union_stages(
        {
            stage: df.orderBy(*df.columns)
            for stage, df in _build_stage_dfs(subgraph, wedges).items()
        }
    )


def triangle_trace(subgraph: Subgraph) -> DataFrame:
    """Return the :func:`build_stage_listing` rows with their ``pos``, repeating the edges for each triangle side."""
    stage_dfs = _build_stage_dfs(subgraph, materialize(subgraph.wedges())).values()
    numbering_jobs = [
        partial(with_position, df, df.columns, start=1) for df in stage_dfs
    ]
    edges, nodes, heavy_edges, candidates, triangles = run_concurrently(
        subgraph.graph.edges.sparkSession, *numbering_jobs
    )
    stages = {
        "canonical_edges": edges,
        "heavy_nodes": nodes,
        "heavy_edges": heavy_edges,
        "side_ab": heavy_edges,
        "side_ac": heavy_edges.toDF("a", "c", "pos"),
        "candidates": candidates,
        "closing_edges": edges.toDF("b", "c", "pos"),
        "triangles": triangles,
    }
    return _union_stages(stages).select("stage", "pos", "a", "b", "c")


def _build_stage_dfs(subgraph: Subgraph, wedges: DataFrame) -> dict[str, DataFrame]:
    return {
        "canonical_edges": subgraph.graph.edges.selectExpr("src AS a", "dst AS b"),
        "heavy_nodes": subgraph.nodes.frame.selectExpr("node AS a"),
        "heavy_edges": subgraph.edges.frame.selectExpr("src AS a", "dst AS b"),
        "candidates": wedges.drop("closed"),
        "triangles": wedges.filter("closed").drop("closed"),
    }


def _union_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    return concat_datasets(
        *(df.selectExpr(f"'{stage}' AS stage", "*") for stage, df in stages.items())
    )
