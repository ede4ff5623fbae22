"""Merge new links into a stored graph and report the changes to its heavy-hitter triangles."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.output import job_output
from tallyloom.operators.triangles import heavy_hitter_triangles, triangle_changes
from tallyloom.runtime.parallel import run_concurrently
from tallyloom.runtime.paths import check_paths
from tallyloom.sources.edge_store import EdgeStore
from tallyloom.sources.tables import read_with_schema


def merge_and_compare(store: EdgeStore, links: DataFrame) -> DataFrame:
    """Merge ``links`` into ``store`` and return the heavy-hitter triangles gained, lost or kept.

    The heavy-hitter threshold rises with the edge count, so triangles can be lost even though no edge is removed.
    """
    previous_version = store.version

    def merge_and_list_triangles() -> DataFrame:
        store.merge(links)
        return heavy_hitter_triangles(store.graph())

    triangle_dfs = run_concurrently(
        links.sparkSession,
        lambda: heavy_hitter_triangles(store.graph(previous_version)),
        merge_and_list_triangles,
    )
    return triangle_changes(*triangle_dfs)


def merge_links(spark: SparkSession, links: str, store: str, output: str) -> DataFrame:
    """Merge a Parquet table of links into an edge table and report the changes in heavy-hitter triangles.

    Creates the edge table at ``store`` if it does not exist. Writes the ``changes`` table.
    """
    check_paths(spark, [links], store, may_exist=True)
    with job_output(spark, output, links) as out:
        return out.table(
            "changes",
            merge_and_compare(
                EdgeStore(spark, store), read_with_schema(spark, links, "edge_pairs")
            ),
        )
