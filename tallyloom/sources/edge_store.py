"""A versioned graph store that merges incoming edges incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.graph import Graph, canonical_edges, neighbours
from tallyloom.operators.joins import Sized
from tallyloom.runtime.storage import release
from tallyloom.sources.batched import BatchedTable

EDGE_KEY = ["src", "dst"]
# Compact the edge log into a single snapshot when a read would scan more than this many batches.
COMPACT_AFTER = 32


class EdgeStore:
    """Deduplicated canonical ``edges``, with a snapshot of node ``degrees`` for each version."""

    def __init__(self, spark: SparkSession, path: str):
        self.edges = BatchedTable(spark, f"{path}/edges", "src bigint, dst bigint")
        self.degrees = BatchedTable(
            spark, f"{path}/degrees", "node bigint, degree bigint"
        )

    @property
    def version(self) -> int:
        """The latest committed version, or 0 for an empty store."""
        return max(self.degrees.batches(), default=0)

    def merge(self, edge_pairs_df: DataFrame, version: int | None = None) -> None:
        """Idempotently insert the edges of ``edge_pairs_df`` (``u, v``) that are not already stored.

        The merge commits the next version by default, and is a no-op if ``version`` is already committed.
        Degrees are updated incrementally from the new edges only.
        """
        current_version = self.version
        version = version or current_version + 1
        if version <= current_version:
            return
        self.edges.compact(COMPACT_AFTER, current_version)
        increments_df = neighbours(
            self._insert(canonical_edges(edge_pairs_df), current_version, version)
        ).selectExpr("node", "1L AS degree")
        degrees_df = (
            self.degrees.read(current_version)
            .union(increments_df)
            .groupBy("node")
            .agg(F.sum("degree").alias("degree"))
        )
        self.degrees.write(degrees_df, version, full=True)

    def graph(self, version: int | None = None) -> Graph:
        """Return the graph as of ``version``, defaulting to the latest."""
        version = self.version if version is None else version
        degrees_df = self.degrees.read(version)
        edge_count, node_count = degrees_df.selectExpr(
            "coalesce(sum(degree), 0) DIV 2", "count(*)"
        ).first()
        return Graph(self.edges.read(version), degrees_df, edge_count, node_count)

    def _insert(
        self, edges: DataFrame, current_version: int, version: int
    ) -> DataFrame:
        """Write and return the edges that are not already stored.

        If the incoming edges can be broadcast, so can their stored matches, which avoids shuffling the store.
        """
        if not current_version:
            return self.edges.write(edges, version)
        incoming = Sized.measure(edges)
        stored_df = self.edges.read(current_version)
        existing_df = (
            F.broadcast(
                stored_df.join(F.broadcast(incoming.frame), EDGE_KEY, "left_semi")
            )
            if incoming.fits
            else stored_df
        )
        inserted_df = self.edges.write(
            incoming.frame.join(existing_df, EDGE_KEY, "left_anti"), version
        )
        release(incoming.frame)
        return inserted_df
