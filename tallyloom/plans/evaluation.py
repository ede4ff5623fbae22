"""Evaluate external models from their logged ``model_outputs`` and training ``batch_log``.

Log rows are deduplicated. Outputs are included only if their scores are finite and, for metrics that need a
label, the label is one of the scored classes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.scores import all_finite, scale_heatmap
from tallyloom.operators import history, metrics, predictions
from tallyloom.operators.datasets import lookup_class_weight, sample_one_per_class
from tallyloom.operators.predictions import (
    IS_CLEAN,
    OUTPUT_KEY,
    distinct_predictions,
    labelled_predictions,
)
from tallyloom.sources.faces import EMOTIONS, decode_faces, filter_valid_faces
from tallyloom.sources.tables import read_table

EXAMPLE_KEY = ["model", "example_id"]


def _outputs(spark: SparkSession, data_dir: str, condition: str = "true") -> DataFrame:
    return read_table(spark, data_dir, "model_outputs").filter(condition)


def _read_unperturbed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outputs(spark, data_dir, "attack = 'none'")


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's predicted class, confidence, probabilities and log-probabilities."""
    logits_df = (
        _outputs(spark, data_dir)
        .filter(all_finite("scores"))
        .select(*OUTPUT_KEY, "scores")
    )
    return predictions.with_class_scores(logits_df.dropDuplicates(OUTPUT_KEY)).drop(
        "scores"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.confusion_matrix(
        distinct_predictions(_read_unperturbed_outputs(spark, data_dir)), ["model"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class."""
    return metrics.classification_report(
        distinct_predictions(_read_unperturbed_outputs(spark, data_dir)),
        ["model"],
        "class_no",
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and its macro and weighted precision, recall and F1."""
    return metrics.averaged_metrics(
        distinct_predictions(_read_unperturbed_outputs(spark, data_dir)), ["model"]
    )


def weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test loss, plus a class-weighted loss for the emotion models.

    Class weights are derived from the label distribution of the training faces.
    """
    train_df = filter_valid_faces(
        decode_faces(read_table(spark, data_dir, "face_rows"))
    ).filter("split = 'train'")
    class_weight = lookup_class_weight(
        F.col("label"), train_df, "emotion", len(EMOTIONS)
    )
    outputs_df = labelled_predictions(
        _read_unperturbed_outputs(spark, data_dir)
    ).dropDuplicates(OUTPUT_KEY)
    return metrics.cross_entropy(
        outputs_df,
        ["model"],
        F.when(F.col("model").startswith("emotion"), class_weight),
    )


def correct_class_subset(
    spark: SparkSession, data_dir: str, classes: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Return the examples in ``classes`` that each emotion model classifies correctly."""
    clean_df = distinct_predictions(
        _outputs(spark, data_dir, f"{IS_CLEAN} AND startswith(model, 'emotion')")
    )
    return predictions.filter_classes(clean_df, classes, correct_only=True).select(
        *EXAMPLE_KEY, "label"
    )


def confident_sample_per_class(
    spark: SparkSession, data_dir: str, threshold: float = 0.65
) -> DataFrame:
    """Randomly sample one high-confidence example per model and true class."""
    outputs_df = labelled_predictions(_read_unperturbed_outputs(spark, data_dir))
    confident_df = predictions.filter_confidence(outputs_df, threshold, confident=True)
    candidates_df = confident_df.select(
        *OUTPUT_KEY, "label", "pred", "confidence"
    ).distinct()
    return sample_one_per_class(
        candidates_df, ["model", "label"], OUTPUT_KEY
    ).selectExpr(
        "model", "label", "n AS n_confident", "example_id", "pred", "confidence"
    )


def uncertain_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return low-confidence predictions for both labelled and unlabelled examples."""
    outputs_df = predictions.with_predictions(_outputs(spark, data_dir, IS_CLEAN))
    uncertain_df = predictions.filter_confidence(outputs_df, threshold, confident=False)
    return uncertain_df.select(*EXAMPLE_KEY, "label", "pred", "confidence").distinct()


def scaled_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each logged activation map to greyscale values from 0 to 255."""
    heatmaps_df = _outputs(spark, data_dir).filter(all_finite("heatmap"))
    return heatmaps_df.select(
        *OUTPUT_KEY, scale_heatmap("heatmap").alias("levels")
    ).distinct()


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples classified correctly before a perturbation and misclassified after it."""
    outputs_df = distinct_predictions(_outputs(spark, data_dir))
    flips_df = predictions.find_prediction_flips(
        outputs_df.filter(IS_CLEAN), outputs_df.filter("attack != 'none'"), EXAMPLE_KEY
    )
    return flips_df.select(*EXAMPLE_KEY, "attack", "epsilon", "label", "pred_after")


def robustness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per model, attack type and epsilon."""
    outputs_df = distinct_predictions(_outputs(spark, data_dir))
    return predictions.robustness_report(outputs_df, ["model", "attack", "epsilon"])


def targeted_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the targeted attack success rate per model, epsilon, target class and source class."""
    outputs_df = distinct_predictions(_outputs(spark, data_dir), "target")
    attacked_df = outputs_df.filter(
        "attack = 'targeted' AND target != label"
    ).withColumnRenamed("pred", "pred_after")
    clean_df = outputs_df.filter(IS_CLEAN).selectExpr(
        *EXAMPLE_KEY, "pred AS pred_before"
    )
    group_cols = ["model", "epsilon", "target", "label"]
    return predictions.targeted_success_rate(
        attacked_df.join(clean_df, EXAMPLE_KEY, "left"), group_cols
    )


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run, epoch and split."""
    batches_df = (
        read_table(spark, data_dir, "batch_log")
        .select(*history.BATCH_COLUMNS)
        .distinct()
    )
    return history.epoch_history(batches_df)


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs where each run's validation loss or accuracy improved, and identify the best one."""
    return history.best_epochs(epoch_history(spark, data_dir).filter("split = 'valid'"))
