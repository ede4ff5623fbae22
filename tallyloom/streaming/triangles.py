"""Maintain a table of heavy-hitter triangles as the graph and its degree threshold grow."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.thresholds import threshold_sqrt
from tallyloom.operators.triangles import Subgraph
from tallyloom.runtime.storage import release
from tallyloom.sources.batched import BatchedTable
from tallyloom.sources.edge_store import EdgeStore
from tallyloom.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_parquet_stream,
)


def track_heavy_triangles(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming edges into a stored graph and recompute its heavy-hitter triangles after each micro-batch.

    Edges between heavy nodes are stored in their own table. Each batch adds its new edges and drops those of nodes
    that are now below the threshold; the full edge history is read only when a node has just become heavy.
    Maintains the ``graph``, ``heavy_nodes``, ``heavy_edges`` and ``triangles`` outputs.
    """
    edge_store = EdgeStore(spark, f"{output}/graph")
    heavy_nodes = BatchedTable(spark, f"{output}/heavy_nodes", "node bigint")
    heavy_edges = BatchedTable(spark, f"{output}/heavy_edges", "src bigint, dst bigint")
    triangles = BatchedTable(
        spark, f"{output}/triangles", "a bigint, b bigint, c bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edge_store.merge(batch_df, batch_id + 1)
        graph = edge_store.graph(batch_id + 1)
        min_degree = threshold_sqrt(graph).min_degree
        nodes = heavy_nodes.write(
            graph.heavy_nodes(min_degree).frame.select("node"), batch_id, full=True
        )
        if (
            batch_id
            and nodes.join(
                heavy_nodes.read(batch_id - 1), "node", "left_anti"
            ).isEmpty()
        ):
            graph = replace(
                graph,
                edges=heavy_edges.read(batch_id - 1).union(
                    edge_store.edges.read_batch(batch_id + 1)
                ),
            )
        heavy_subgraph = Subgraph.of(graph, min_degree)
        heavy_edges.write(
            heavy_subgraph.edges.frame.select("src", "dst"), batch_id, full=True
        )
        triangles.write(
            heavy_subgraph.triangles().select("a", "b", "c"), batch_id, full=True
        )
        release(heavy_subgraph.edges.frame)

    process_available_batches(
        read_parquet_stream(spark, "edge_pairs", source, output, files_per_batch),
        output,
        process_batch,
    )
    return triangles.read()
