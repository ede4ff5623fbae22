"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import store, materialize_with_metrics
from tallyloom.operators.joins import Sized, lookup_join
from tallyloom.runtime.storage import release


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each connected ``node`` in an integer edge list, labelled with the smallest node in its ``component``.

    The number of iterations is logarithmic in component size, even for long chains. Neighbours are only aggregated
    or joined, never collected, so there is no limit on node degree.
    """
    edges = store(_canonicalize_pairs(pairs))
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        )
        is_smaller_neighbour = F.col("other") < F.col("node")
        nodes, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.least(F.min("other"), "node").alias("component"),
                (F.bool_or(is_smaller_neighbour) & (F.count("*") > 1)).alias(
                    "unsettled"
                ),
            ),
            rows=F.count("*"),
            unsettled=F.count_if("unsettled"),
        )
        labels = nodes.select("node", "component")
        if not metrics["unsettled"]:
            release(edges)
            return labels

        larger_neighbours = edges.select(F.col("low").alias("node"), "high")
        large_star = store(
            _canonicalize_pairs(
                lookup_join(
                    larger_neighbours, Sized.at_most(labels, metrics["rows"]), "node"
                ).drop("node")
            )
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller_neighbours = lookup_join(
            large_star, Sized.at_most(min_neighbours, metrics["rows"]), "high"
        ).select("low", "lowest")
        previous_edges = edges
        edges = store(_canonicalize_pairs(smaller_neighbours.union(min_neighbours)))
        release(previous_edges, nodes, large_star)


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    return ordered.filter("high != low").distinct()
