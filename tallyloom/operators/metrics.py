"""Classification metrics over a DataFrame with ``label`` and ``pred`` columns, grouped by the ``by`` columns.

Rows are first aggregated to counts per label and prediction, so later steps run on a small DataFrame. Set
``counted`` if the input is pre-aggregated, with its counts in column ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.scores import log_loss
from tallyloom.functions.sequences import IGNORE_INDEX
from tallyloom.operators.datasets import row_counts
from tallyloom.runtime.storage import materialize

CLASS_METRICS = ("precision", "recall", "f1")


def explode_token_predictions(
    df: DataFrame, labels_col: str, preds_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode parallel arrays into ``pos, label, pred`` rows, dropping positions labelled ``IGNORE_INDEX`` or null.

    ``pred`` is null where the predictions array is too short or null.
    """
    pairs = df.withColumn(preds_col, F.coalesce(preds_col, F.array()))
    pairs = pairs.select(
        *keep, F.posexplode(F.arrays_zip(labels_col, preds_col)).alias("pos", "pair")
    )
    flat_df = pairs.select(
        *keep,
        "pos",
        F.col("pair")[labels_col].alias("label"),
        F.col("pair")[preds_col].alias("pred"),
    )
    return flat_df.filter(F.col("label") != IGNORE_INDEX)


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and ``accuracy``, the fraction of correct predictions. Supports streaming DataFrames."""
    return df.groupBy(*by).agg(
        F.expr("count(*) AS n"), F.expr("avg(double(pred = label)) AS accuracy")
    )


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``label, pred, n`` for every pair of classes in each group, including zero counts."""
    counts = materialize(row_counts(df, *by, "label", "pred"))
    zero_counts = (
        counts.selectExpr(*by, "explode(array(label, pred)) AS class")
        .groupBy(*by)
        .agg(F.collect_set("class").alias("classes"))
        .withColumn("label", F.explode("classes"))
        .repartition(*by, "label")
        .selectExpr(*by, "label", "explode(classes) AS pred", "0L AS n")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(*by, "label", "pred")
        .agg(F.sum("n").alias("n"))
    )


def classification_report(
    df: DataFrame, by: Sequence[str] = (), name: str = "class", counted: bool = False
) -> DataFrame:
    """Compute ``support, predicted, precision, recall, f1`` per class in ``label`` or ``pred``. 0 / 0 yields 0."""
    return (
        _compute_class_metrics(df, by, counted)
        .drop("hits")
        .withColumnRenamed("class", name)
    )


def averaged_metrics(
    df: DataFrame, by: Sequence[str] = (), counted: bool = False
) -> DataFrame:
    """Compute ``n, accuracy, precision, recall, f1`` for each ``averaging``: 'macro' and 'weighted' (by support)."""
    macro = ", ".join(f"avg({metric}) AS {metric}" for metric in CLASS_METRICS)
    weighted = ", ".join(
        f"sum({metric} * support) / sum(support) AS {metric}"
        for metric in CLASS_METRICS
    )
    averages = f"array(struct('macro' AS averaging, {macro}), struct('weighted' AS averaging, {weighted}))"
    return (
        _compute_class_metrics(df, by, counted)
        .groupBy(*by)
        .agg(
            F.expr("sum(support) AS n"),
            F.expr("sum(hits) / sum(support) AS accuracy"),
            F.expr(f"{averages} AS averages"),
        )
        .filter("n > 0")
        .selectExpr("*", "inline(averages)")
        .select(*by, "averaging", "n", "accuracy", *CLASS_METRICS)
    )


def cross_entropy(
    df: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute ``n`` and the mean ``loss`` of the logits in ``scores``, over rows whose ``label`` is a valid index.

    Passing a per-row ``weight`` adds ``weighted_loss``, which is null if the weights sum to zero.
    """
    losses = df.filter("label >= 0 AND label < size(scores)").withColumn(
        "_loss", log_loss("scores", "label")
    )
    aggs = [F.count("*").alias("n"), F.avg("_loss").alias("loss")]
    if weight is not None:
        aggs.append(
            F.try_divide(F.sum(weight * F.col("_loss")), F.sum(weight)).alias(
                "weighted_loss"
            )
        )
    return losses.groupBy(*by).agg(*aggs)


def _compute_class_metrics(
    df: DataFrame, by: Sequence[str], counted: bool
) -> DataFrame:
    label_row = "label, n, 0L, IF(label = pred, n, 0L)"
    pred_row = "pred, 0L, n, 0L"
    return (
        (df if counted else row_counts(df, *by, "label", "pred"))
        .selectExpr(
            *by,
            f"stack(2, {label_row}, {pred_row}) AS (class, support, predicted, hits)",
        )
        .groupBy(*by, "class")
        .agg(
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("support", "predicted", "hits")
            )
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, predicted), 0D) AS precision",
            "coalesce(try_divide(hits, support), 0D) AS recall",
            "2 * hits / (support + predicted) AS f1",
        )
    )
