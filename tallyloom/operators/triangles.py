"""Enumerate triangles, wedges and two-hop paths among nodes that meet a minimum degree.

Each triangle is enumerated only from its lowest-degree node, which bounds the work at O(m^1.5) regardless
of degree skew (Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.operators.graph import Graph, induced_subgraph
from tallyloom.operators.joins import Sized, salted_join
from tallyloom.operators.thresholds import ThresholdRule, threshold_sqrt
from tallyloom.runtime.parallel import get_expansion_partitions
from tallyloom.runtime.settings import get_tile_size

# Orient an edge as an arc ``hub, hub_degree, tip, tip_degree``, starting from its src or its dst.
ORIENTED_FROM_SRC = (
    "struct(src AS hub, src_degree AS hub_degree, dst AS tip, dst_degree AS tip_degree)"
)
ORIENTED_FROM_DST = (
    "struct(dst AS hub, dst_degree AS hub_degree, src AS tip, src_degree AS tip_degree)"
)

# Repartitioning is not worth the cost when the arcs can produce at most this many pairs.
SMALL_PAIR_COUNT = 2**20
# A sample with this many triangles has a standard error of at most 1%.
MIN_SAMPLED_TRIANGLES = 10_000
MIN_COLOURS = 4


@dataclass(frozen=True)
class Subgraph:
    """The ``nodes`` of a graph that meet a minimum degree, and the materialized ``edges`` between them."""

    graph: Graph
    nodes: Sized
    edges: Sized

    @classmethod
    def of(cls, graph: Graph, min_degree: int = 2) -> "Subgraph":
        """Build the induced subgraph. The default keeps every node that could be in a triangle."""
        nodes = graph.heavy_nodes(min_degree)
        return cls(graph, nodes, Sized.measure(induced_subgraph(graph, nodes)))

    def triangles(self) -> DataFrame:
        """Return each triangle once as ``a < b < c``, with the lowest of its node degrees as ``min_degree``."""
        return self._close(self._oriented_wedges(), "left_semi").selectExpr(
            "least(hub, src) AS a",
            "greatest(src, least(hub, dst)) AS b",
            "greatest(hub, dst) AS c",
            "hub_degree AS min_degree",
        )

    def wedges(self) -> DataFrame:
        """Return all ``a < b < c`` with edges a-b and a-c. ``closed`` is true if edge b-c exists."""
        pairs_df = self._close(self._tip_pairs([ORIENTED_FROM_SRC]), "left")
        return pairs_df.selectExpr(
            "hub AS a", "src AS b", "dst AS c", "linked IS NOT NULL AS closed"
        )

    def two_hop_paths(self) -> DataFrame:
        """Return all paths a-b-c with ``a < c``. ``closed`` is true if edge a-c exists."""
        pairs_df = self._close(
            self._tip_pairs([ORIENTED_FROM_SRC, ORIENTED_FROM_DST]), "left"
        )
        return pairs_df.selectExpr(
            "src AS a", "hub AS b", "dst AS c", "linked IS NOT NULL AS closed"
        )

    def estimate_triangle_count(self, seed: int = DEFAULT_SEED) -> int:
        """Estimate the triangle count T, with a standard error of 1% of T or sqrt(3T), whichever is larger.

        Arcs are coloured by hash and only monochromatic wedges are generated, so each triangle is
        sampled with probability 1 / ``num_colours``. The sampling rate starts low and increases until
        the sample contains enough triangles or ``MIN_COLOURS`` is reached.
        """
        num_colours = max(MIN_COLOURS, math.isqrt(self.edges.rows) // 256)
        while True:
            sampled_count = self._close(
                self._oriented_wedges(num_colours, seed), "left_semi"
            ).count()
            if sampled_count >= MIN_SAMPLED_TRIANGLES or num_colours == MIN_COLOURS:
                return sampled_count * num_colours
            num_colours = max(
                MIN_COLOURS,
                num_colours * (sampled_count + 1) // (2 * MIN_SAMPLED_TRIANGLES),
            )

    @cached_property
    def _node_count(self) -> int:
        return self.nodes.frame.count()

    def _oriented_wedges(
        self, num_colours: int = 1, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return wedges centred on their lowest-degree node. At most 2m / d nodes have degree d or higher."""
        low_to_high = (
            f"IF(src_degree <= dst_degree, {ORIENTED_FROM_SRC}, {ORIENTED_FROM_DST})"
        )
        colour = (
            F.expr(f"pmod(xxhash64({seed}, hub, tip), {num_colours})")
            if num_colours > 1
            else None
        )
        return self._tip_pairs(
            [low_to_high],
            F.expr(f"{2 * self.graph.edge_count}L DIV hub_degree"),
            colour,
        )

    def _tip_pairs(
        self,
        orientations: list[str],
        max_out_degree: Column | None = None,
        colour: Column | None = None,
    ) -> DataFrame:
        """Self-join arcs on ``hub`` to get neighbour pairs ``src < dst``, with the degrees of all three nodes.

        If the arcs are too large to broadcast, a high-degree hub's pairs are split into square tiles, each
        with its own join key, to reduce skew. Low-degree hubs fit in one tile and are not replicated.
        """
        arcs_df = self.edges.frame.selectExpr(
            f"inline(array({', '.join(orientations)}))"
        )
        join_keys = ["hub"]
        if colour is not None:
            arcs_df = arcs_df.withColumn("colour", colour)
            join_keys = ["hub", "colour"]
        left_df = arcs_df.withColumnsRenamed({"tip": "src", "tip_degree": "src_degree"})
        right_df = arcs_df.withColumnsRenamed(
            {"tip": "dst", "tip_degree": "dst_degree"}
        )

        if Sized.at_most(arcs_df, len(orientations) * self.edges.rows).fits:
            if (
                self.edges.rows * min(self.edges.rows, self.nodes.rows)
                > SMALL_PAIR_COUNT
            ):
                left_df = left_df.repartition(
                    get_expansion_partitions(arcs_df), "hub", "src"
                )
            return left_df.join(
                F.broadcast(right_df.drop("hub_degree")), join_keys
            ).filter("src < dst")

        bounds = [
            F.col("hub_degree"),
            F.lit(self._node_count),
            *([] if max_out_degree is None else [max_out_degree]),
        ]
        num_tiles = F.ceil(F.least(*bounds) / get_tile_size(arcs_df.sparkSession))
        tile_indices = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        left_df = left_df.withColumn(
            "row", F.pmod(F.xxhash64("src"), num_tiles)
        ).withColumn("column", tile_indices)
        right_df = right_df.withColumn(
            "column", F.pmod(F.xxhash64("dst"), num_tiles)
        ).withColumn("row", tile_indices)
        pairs_df = left_df.join(
            right_df.drop("hub_degree"), [*join_keys, "row", "column"]
        )
        return pairs_df.filter("src < dst").drop("row", "column")

    def _close(self, pairs_df: DataFrame, how: str) -> DataFrame:
        """Join neighbour pairs to the edges. A pair occurs once per common neighbour, so hot keys are salted."""
        edges_df = self.edges.frame.withColumn("linked", F.lit(True))
        if self.edges.fits:
            return pairs_df.join(
                F.broadcast(edges_df.select("src", "dst", "linked")),
                ["src", "dst"],
                how,
            )
        max_common_neighbours = F.least(
            "src_degree", "dst_degree", F.lit(self._node_count)
        )
        return salted_join(
            pairs_df,
            replace(self.edges, frame=edges_df),
            ["src", "dst"],
            max_common_neighbours,
            how,
        )


def heavy_hitter_triangles(
    graph: Graph, rule: ThresholdRule = threshold_sqrt
) -> DataFrame:
    """Return the triangles ``a < b < c`` whose nodes are all heavy hitters under ``rule``."""
    return Subgraph.of(graph, rule(graph).min_degree).triangles().select("a", "b", "c")


def node_triangle_counts(graph: Graph, min_degree: int) -> DataFrame:
    """Return each node's ``degree`` and its counts of ``triangles`` and ``heavy_triangles`` (heavy hitters only)."""
    triangle_nodes_df = (
        Subgraph.of(graph)
        .triangles()
        .selectExpr(
            "explode(array(a, b, c)) AS node", f"min_degree >= {min_degree} AS heavy"
        )
    )
    return (
        graph.degrees.unionByName(triangle_nodes_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            F.count("heavy").alias("triangles"),
            F.count_if("heavy").alias("heavy_triangles"),
        )
    )


def triangle_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return every triangle in either DataFrame, with a ``status`` of 'gained', 'lost' or 'kept'."""
    return (
        before_df.selectExpr("a", "b", "c", "-1 AS change")
        .unionByName(after_df.selectExpr("a", "b", "c", "1 AS change"))
        .groupBy("a", "b", "c")
        .agg(
            F.expr(
                "CASE sum(change) WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'kept' END AS status"
            )
        )
    )
