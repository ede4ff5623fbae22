"""Degree threshold rules for classifying nodes as heavy hitters."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import functions as F

from tallyloom.operators.graph import Graph

# Maximum number of histogram bins per pass of the exact quantile search.
HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class Threshold:
    """A heavy-hitter threshold: ``degree >= value``, or ``degree > value`` if ``strict``."""

    value: float
    strict: bool = False

    @property
    def min_degree(self) -> int:
        """The smallest integer degree that satisfies the threshold."""
        return math.floor(self.value) + 1 if self.strict else math.ceil(self.value)


ThresholdRule = Callable[[Graph], Threshold]


def threshold_sqrt(graph: Graph, floor: bool = True, strict: bool = False) -> Threshold:
    """Return the square root of the edge count, rounded down by default."""
    return Threshold((math.isqrt if floor else math.sqrt)(graph.edge_count), strict)


def threshold_mean_stddev(graph: Graph, k: float = 1.0) -> Threshold:
    """Return the mean degree plus ``k`` sample standard deviations, rounded down.

    Sums use exact integer arithmetic so that partition-dependent rounding error cannot change the result.
    """
    num_nodes = graph.node_count
    degree_sum = 2 * graph.edge_count
    if num_nodes < 2:
        return Threshold(degree_sum)
    sum_squares = int(
        graph.degrees.selectExpr(
            "sum(CAST(degree AS DECIMAL(17, 0)) * degree)"
        ).first()[0]
    )
    variance = (num_nodes * sum_squares - degree_sum**2) / (num_nodes * (num_nodes - 1))
    return Threshold(math.floor(degree_sum / num_nodes + k * math.sqrt(variance)))


def threshold_quantile(
    graph: Graph, q: float = 0.9, rel_error: float = 0.0
) -> Threshold:
    """Return the nearest-rank ``q`` quantile of node degrees, within a relative rank error of ``rel_error``."""
    if not graph.node_count:
        return Threshold(0)
    if rel_error:
        approx_quantile = F.percentile_approx("degree", q, math.ceil(1 / rel_error))
        return Threshold(graph.degrees.agg(approx_quantile).first()[0])
    return Threshold(
        _nth_smallest_degree(
            graph, max(1, math.ceil(Fraction(str(q)) * graph.node_count))
        )
    )


def _nth_smallest_degree(graph: Graph, n: int) -> int:
    # Every node ranked n or later has at least the target degree, so the degree sum gives an upper bound.
    # One histogram pass is usually enough.
    low = 1
    high = 2 * graph.edge_count // (graph.node_count - n + 1)
    while low < high:
        width = (high - low) // HISTOGRAM_BINS + 1
        candidates_df = graph.degrees.filter(f"degree BETWEEN {low} AND {high}")
        for index, count in sorted(
            candidates_df.groupBy(F.expr(f"(degree - {low}) DIV {width}"))
            .count()
            .collect()
        ):
            if n <= count:
                low, high = low + index * width, low + (index + 1) * width - 1
                break
            n -= count
    return low


RULES: dict[str, ThresholdRule] = {
    "floor_sqrt": threshold_sqrt,
    "floor_sqrt_strict": partial(threshold_sqrt, strict=True),
    "sqrt": partial(threshold_sqrt, floor=False),
    "mean_stddev": threshold_mean_stddev,
    "quantile": threshold_quantile,
}
