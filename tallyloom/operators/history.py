"""Training curves and checkpoint epoch selection from a log with one row per mini-batch."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.runtime.settings import get_max_rows_per_key
from tallyloom.runtime.storage import materialize

EPOCH_KEY = ["run", "epoch", "split"]
BATCH_COLUMNS = [*EPOCH_KEY, "batch", "loss", "correct", "total"]

# Floating-point sums depend on the order of their terms, which could break a tie between two epochs.
# To avoid this, each loss is split at 2**-30 into high and low parts, which both sum without rounding.
_LOSS_REMAINDER = "nanvl(loss % pow(2, -30), 0D)"
_MEAN_LOSS = f"(sum(loss - {_LOSS_REMAINDER}) + sum({_LOSS_REMAINDER})) / count(loss)"
_IS_IMPROVEMENT = "to_beat IS NULL OR merit > to_beat"


def epoch_history(batches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``batches``, ``loss``, ``accuracy`` and any ``extra_aggs`` per run, epoch and split.

    ``batches`` must be deduplicated and may be a streaming DataFrame. Loss is the unweighted mean of the
    non-null batch losses; accuracy is computed over the batches where ``correct`` is not null.
    """
    return batches.groupBy(*EPOCH_KEY).agg(
        F.expr("count(*) AS batches"),
        F.expr(f"{_MEAN_LOSS} AS loss"),
        F.expr(
            "try_divide(sum(correct), sum(IF(correct IS NULL, NULL, total))) AS accuracy"
        ),
        *extra_aggs,
    )


def best_epochs(history: DataFrame) -> DataFrame:
    """Return ``run, metric, epoch, score, is_best`` for epochs of one split that strictly improve on all earlier ones.

    'loss' must decrease from infinity and 'accuracy' must increase from 0. Null and NaN scores are
    skipped. ``is_best`` flags the last improvement. Each run is bucketed into epoch ranges, and each bucket is
    compared with the best score of the earlier ones, so that a long run never lands in a single window partition.
    """
    stack_args = (
        "'loss', loss, -loss, double('-inf'), 'accuracy', accuracy, accuracy, 0D"
    )
    bucket_key = ["run", "metric", "span"]
    bucket_improvements = materialize(
        history.selectExpr(
            "run", "epoch", f"stack(2, {stack_args}) AS (metric, score, merit, start)"
        )
        .filter("merit > start AND NOT isnan(merit)")
        .withColumn(
            "span", F.floor(F.col("epoch") / get_max_rows_per_key(history.sparkSession))
        )
        .withColumn(
            "to_beat",
            _previous_best_score(Window.partitionBy(bucket_key).orderBy("epoch")),
        )
        .filter(_IS_IMPROVEMENT)
        .select(*bucket_key, "epoch", "score", "merit")
    )
    window = Window.partitionBy("run", "metric")
    bucket_maxima = bucket_improvements.groupBy(bucket_key).agg(
        F.max("merit").alias("merit")
    )
    baselines = bucket_maxima.select(
        *bucket_key,
        _previous_best_score(window.orderBy("span")).alias("to_beat"),
        F.max("merit").over(window).alias("best"),
    )
    improvements = bucket_improvements.join(baselines, bucket_key).filter(
        _IS_IMPROVEMENT
    )
    return improvements.selectExpr(
        "run", "metric", "epoch", "score", "merit = best AS is_best"
    )


def _previous_best_score(window: WindowSpec) -> Column:
    return F.max("merit").over(window.rowsBetween(Window.unboundedPreceding, -1))
