"""Helpers that prevent the optimizer from inlining an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so downstream filters reuse its selected value. Filters on other columns are still pushed down."""
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once per row even if ``func`` uses it for every array element."""
    return F.get(F.transform(F.array(expr), func), 0)
