"""Classifier outputs: inference, prediction log cleaning, filtering and robustness metrics.

A prediction log is keyed by ``model``, ``example_id``, ``attack`` and ``epsilon``, and may contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.reuse import evaluate_once
from tallyloom.functions.scores import (
    all_finite,
    confidence,
    log_softmax,
    predicted_class,
)
from tallyloom.models.network import Model
from tallyloom.operators.metrics import averaged_metrics

OUTPUT_KEY = ["example_id", "model", "attack", "epsilon"]
IS_CLEAN = "attack = 'none' AND epsilon = 0"


def classify(df: DataFrame, features_col: Column | str, model: Model) -> DataFrame:
    """Apply a model to every row, adding ``scores``, ``pred`` and the ``confidence`` in the predicted class."""
    scored_df = df.withColumn("scores", model.scores(features_col))
    return scored_df.withColumns(
        {"pred": predicted_class("scores"), "confidence": confidence("scores")}
    )


def with_predictions(outputs: DataFrame) -> DataFrame:
    """Keep rows whose ``scores`` are all finite and add the predicted class as ``pred``."""
    return outputs.filter(all_finite("scores")).withColumn(
        "pred", predicted_class("scores")
    )


def labelled_predictions(outputs: DataFrame) -> DataFrame:
    """Return the rows of :func:`with_predictions` whose ``label`` is a valid index into ``scores``."""
    return with_predictions(outputs).filter("label >= 0 AND label < size(scores)")


def distinct_predictions(outputs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Deduplicate labelled outputs to their key, ``label``, ``pred`` and ``extra_cols``, without shuffling scores."""
    return (
        labelled_predictions(outputs)
        .select(*OUTPUT_KEY, "label", "pred", *extra_cols)
        .distinct()
    )


def with_class_scores(df: DataFrame, scores_col: str = "scores") -> DataFrame:
    """Add ``pred``, ``confidence``, ``probs`` and ``log_probs`` for a column of finite logits."""
    return df.withColumn("log_probs", log_softmax(scores_col)).select(
        *df.columns,
        predicted_class(scores_col).alias("pred"),
        F.expr("exp(array_max(log_probs)) AS confidence"),
        F.expr("transform(log_probs, value -> exp(value)) AS probs"),
        "log_probs",
    )


def filter_confidence(df: DataFrame, threshold: float, confident: bool) -> DataFrame:
    """Add ``confidence`` and keep rows above ``threshold``, or at or below it if ``confident`` is false."""
    scored_df = df.withColumn("confidence", evaluate_once(confidence("scores")))
    return scored_df.filter((F.col("confidence") > threshold) == confident)


def filter_classes(
    df: DataFrame, classes: Sequence[int], correct_only: bool = False
) -> DataFrame:
    """Keep rows whose label is in ``classes``, optionally only those predicted correctly."""
    filtered_df = df.filter(F.col("label").isin(*classes))
    return filtered_df.filter("pred = label") if correct_only else filtered_df


def find_prediction_flips(
    before_df: DataFrame, after_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return misclassified rows of ``after_df`` whose single matching row in ``before_df`` was classified correctly.

    ``label`` is taken from ``before_df``, and ``pred`` is renamed to ``pred_after``.
    """
    correct_df = before_df.filter("pred = label").select(*join_keys, "label")
    perturbed_df = after_df.drop("label").withColumnRenamed("pred", "pred_after")
    return perturbed_df.join(correct_df, list(join_keys)).filter("pred_after != label")


def robustness_report(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``accuracy`` and support-weighted ``f1`` for each perturbation type and strength."""
    return (
        averaged_metrics(df, by)
        .filter("averaging = 'weighted'")
        .select(*by, "n", "accuracy", "f1")
    )


def targeted_success_rate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the targeted attack success rate from ``target``, ``label``, ``pred_before`` and ``pred_after``.

    Only examples classified correctly before the attack are eligible. Returns the ``eligible`` count, the
    ``successes`` among them and ``success_pct``, which is 0 if no example is eligible.
    """
    return (
        df.groupBy(*by)
        .agg(
            F.expr("count_if(pred_before = label) AS eligible"),
            F.expr(
                "count_if(pred_before = label AND pred_after = target) AS successes"
            ),
        )
        .selectExpr(
            "*", "coalesce(try_divide(100D * successes, eligible), 0D) AS success_pct"
        )
    )
