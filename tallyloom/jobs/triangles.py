"""Jobs that list the triangles among heavy-hitter nodes in edge-list text files.

The three jobs differ in line format, degree threshold and reports. Rerunning a job overwrites its own
results in the output directory and leaves other files untouched.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyloom.jobs.output import JobOutput, job_output
from tallyloom.operators.datasets import row_counts
from tallyloom.operators.graph import Graph, degree_ranking
from tallyloom.operators.graph_reports import graph_summary, build_stage_listing
from tallyloom.operators.thresholds import RULES, Threshold
from tallyloom.operators.triangles import Subgraph, heavy_hitter_triangles
from tallyloom.runtime.storage import materialize
from tallyloom.sources import edge_lists


def list_triangles(
    spark: SparkSession, edges: str, output: str, rule: str = "floor_sqrt"
) -> DataFrame:
    """List heavy-hitter triangles from loosely formatted edge lists, with a report on every stage.

    Writes ``triangles``, ``rejects``, ``summary``, ``degrees`` and ``stages``.
    """
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")
    with job_output(spark, output, edges, rerun_by="list_triangles") as out:
        graph = _load_graph(out, edges, edge_lists.FIRST_PAIR_PATTERN)
        threshold = RULES[rule](graph)
        out.start(_write_degrees, out, graph, threshold)
        subgraph = Subgraph.of(graph, threshold.min_degree)
        wedges = materialize(subgraph.wedges())
        out.start(
            lambda: edge_lists.write_stages(
                build_stage_listing(subgraph, wedges), out.path("stages"), out.mode
            )
        )
        return _write_triangles_and_summary(
            out, wedges.filter("closed"), subgraph, threshold
        )


def list_triangles_strict(
    spark: SparkSession, edges: str, output: str, sep: str = " "
) -> DataFrame:
    """List the triangles among nodes strictly above the square-root threshold, from delimited files.

    Writes ``triangles``, ``rejects``, ``summary`` and ``degrees``.
    """
    with job_output(spark, output, edges, rerun_by="list_triangles_strict") as out:
        graph = _load_graph(out, edges, edge_lists.delimited_fields_pattern(sep))
        threshold = RULES["floor_sqrt_strict"](graph)
        out.start(_write_degrees, out, graph, threshold)
        subgraph = Subgraph.of(graph, threshold.min_degree)
        return _write_triangles_and_summary(
            out, subgraph.triangles(), subgraph, threshold
        )


def list_triangles_csv(spark: SparkSession, edges: str, output: str) -> DataFrame:
    """List heavy-hitter triangles as CSV from whitespace-separated files, using the exact square-root threshold.

    Writes ``triangles`` and ``rejects``.
    """
    with job_output(spark, output, edges, rerun_by="list_triangles_csv") as out:
        triangles = heavy_hitter_triangles(
            _load_graph(out, edges, edge_lists.WHITESPACE_FIELDS_PATTERN), RULES["sqrt"]
        )
        edge_lists.write_triangles(
            triangles, out.path("triangles"), sep=",", mode=out.mode
        )
        return edge_lists.read_triangles(spark, out.path("triangles"), sep=",")


def _load_graph(out: JobOutput, edges: str, line_pattern: str) -> Graph:
    """Build the graph and quarantine lines that yield no edge, with the reject reason and occurrence count.

    A single aggregation deduplicates both edges and rejected lines, so the text is parsed only once.
    """
    lines = edge_lists.read_edge_list(out.spark, edges, line_pattern).selectExpr(
        "least(u, v) AS src",
        "greatest(u, v) AS dst",
        "nullif(status, 'edge') AS reason",
        "IF(status = 'edge', NULL, line) AS line",
    )
    deduplicated = materialize(row_counts(lines, *lines.columns))
    out.quarantine(
        deduplicated.filter("reason IS NOT NULL").select("reason", "line", "n")
    )
    return Graph.from_edges(deduplicated.filter("reason IS NULL").select("src", "dst"))


def _write_triangles_and_summary(
    out: JobOutput, triangles: DataFrame, subgraph: Subgraph, threshold: Threshold
) -> DataFrame:
    path = out.path("triangles")
    observation = Observation()
    edge_lists.write_triangles(
        triangles.observe(observation, F.count("*").alias("n")), path, mode=out.mode
    )
    edge_lists.write_summary(
        graph_summary(subgraph, threshold, observation.get["n"]),
        path,
        out.path("summary"),
        out.mode,
    )
    return edge_lists.read_triangles(out.spark, path)


def _write_degrees(out: JobOutput, graph: Graph, threshold: Threshold) -> None:
    edge_lists.write_degree_ranking(
        degree_ranking(graph, threshold.min_degree), out.path("degrees"), out.mode
    )
