"""Temperature-based source mixing: a source's weight is proportional to its token share raised to a power in [0, 1]."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.names import hashable_columns, unique_column_name
from tallyloom.functions.reuse import evaluate_once
from tallyloom.llm.frames import materialize_with_size, store, text_or_empty
from tallyloom.llm.identity import with_row_identity
from tallyloom.llm.texts import WORD_PATTERN
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.storage import release

BISECTION_ITERATIONS = 60
# Prevents floating-point error from pushing a quota or entropy just below a threshold that it meets exactly.
ROUNDING_TOLERANCE = 1e-12


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, as an estimate for when no token count is available."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame,
    entropy: float = 0.999,
    max_epochs: float = 2.0,
    budget: int | None = None,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents according to :func:`source_weights`, returning one row per sampled document per epoch.

    Each source's documents are hashed into blocks. The blocks are read in a new random order every ``epoch``, until
    the next document would exceed the source's quota. The output adds ``epoch``, ``n_tokens``, ``source_weight`` and
    a ``position`` from 0 to 1; ordering by position interleaves the sources evenly.
    ``tokens`` is the per-row token count and defaults to the word count of ``text``.

    A null source is treated as a separate source. Rows with a null, zero or negative token count are dropped.
    Duplicate rows and rows with a null key are treated as distinct documents. Empty input yields an empty result.
    """
    # Keep both the rows per block and the blocks per source within about the square root of the row count.
    num_blocks = int(docs.count() ** 0.5) + 1
    size_col, block_col, plan_col, offset_col, epoch_start_col = (
        unique_column_name(name, docs)
        for name in ("size", "cell", "plan", "before", "turn")
    )
    row_id_col = unique_column_name("identity", docs)
    docs_with_id = with_row_identity(docs, row_id_col, key, *hashable_columns(docs))
    docs_with_size = docs_with_id.withColumn(
        size_col,
        evaluate_once((word_count() if tokens is None else tokens).cast("bigint")),
    )
    row_hash = F.xxhash64(F.lit(seed), row_id_col)
    block_key = F.struct(
        F.struct(F.col(source).alias("name")).alias("source"),
        F.pmod(row_hash, F.lit(num_blocks)).alias("block"),
    )
    valid_docs = docs_with_size.filter(F.col(size_col) > 0).withColumn(
        block_col, block_key
    )

    block_totals = store(
        valid_docs.groupBy(block_col)
        .agg(F.sum(size_col))
        .toDF("cell", "size")
        .select("cell", "cell.source", "size")
    )
    source_totals = store(
        block_totals.groupBy("source").agg(F.sum("size").alias("tokens"))
    )
    weights = materialize_with_size(
        source_weights(source_totals, entropy, max_epochs, budget)
    )
    schedule = materialize_with_size(
        _schedule(lookup_join(block_totals, weights, "source"), seed).toDF(
            block_col, plan_col
        )
    )
    release(block_totals, source_totals, weights.frame)

    block_window = Window.partitionBy(block_col).orderBy(row_hash, row_id_col)
    docs_with_offset = lookup_join(valid_docs, schedule, block_col).withColumn(
        offset_col, F.sum(size_col).over(block_window) - F.col(size_col)
    )
    start_offset = F.col(epoch_start_col)["start"] + F.col(offset_col)
    quota = F.col(plan_col)["quota"]
    sampled_docs = docs_with_offset.withColumn(
        epoch_start_col, F.explode(F.col(plan_col)["turns"])
    ).filter(start_offset + F.col(size_col) <= quota)
    output_columns = {
        "n_tokens": F.col(size_col),
        "epoch": F.col(epoch_start_col)["epoch"],
        "source_weight": F.col(plan_col)["weight"],
        "position": start_offset / quota,
    }
    return sampled_docs.withColumns(output_columns).drop(
        row_id_col, size_col, block_col, plan_col, offset_col, epoch_start_col
    )


def source_weights(
    sources: DataFrame, entropy: float, max_epochs: float, budget: int | None = None
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` columns to a DataFrame of sources with positive ``tokens`` counts.

    Uses the largest exponent at which the weights' normalized entropy (relative to uniform weights) is at least
    ``entropy``. If any source would then be read more than ``max_epochs`` times, uses the smallest exponent within
    that limit instead. A source's quota is its weight times ``budget``, which defaults to the corpus token count.
    """
    if not 0 <= entropy <= 1 or (budget or 0) < 0:
        raise ValueError("the entropy must be from 0 to 1, and the budget not negative")
    # Small enough to collect: there is one row per distinct size, and n distinct sizes need at least n * n / 2 tokens.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    total_tokens = float(sizes @ counts)
    budget = total_tokens if budget is None else budget
    if total_tokens and budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget:,.0f} tokens are more than {max_epochs} epochs of the corpus"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            >= entropy * np.log(counts.sum()) - ROUNDING_TOLERANCE
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    exponent = (
        max(
            _bisect(meets_entropy_target, 0.0, 1.0),
            _bisect(is_within_epoch_limit, 1.0, 0.0),
        )
        if total_tokens
        else 1.0
    )
    weight = F.pow("tokens", exponent) / (float(sizes**exponent @ counts) or 1.0)
    quota = F.floor(
        F.least(
            weight * (budget * (1 + ROUNDING_TOLERANCE)),
            F.col("tokens") * float(max_epochs),
        )
    )
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value closest to ``target`` that satisfies a monotonic predicate known to be true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _schedule(cells: DataFrame, seed: int) -> DataFrame:
    """Build each sampled block's read plan: its epochs, each with the number of tokens already read from its source."""
    last_epoch = F.floor(F.col("quota") / F.col("tokens")).cast("int")
    block_epochs = cells.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "cell"), "cell"
    )
    start_offset = (
        F.col("epoch") * F.col("tokens")
        + F.sum("size").over(epoch_window)
        - F.col("size")
    )
    reads_by_block = (
        block_epochs.withColumn("start", start_offset)
        .filter("start < quota")
        .groupBy("cell", "weight", "quota")
    )
    plans = reads_by_block.agg(
        F.collect_list(F.struct("epoch", "start")).alias("turns")
    )
    return plans.select("cell", F.struct("weight", "quota", "turns").alias("plan"))
