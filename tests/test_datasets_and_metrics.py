"""Test splits, sampling, class balancing and metrics against worked examples."""

import math
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tallyloom.functions import scores
from tallyloom.functions.draws import random_below
from tallyloom.functions.labels import label_code, label_name
from tallyloom.operators import datasets, metrics, predictions
from tallyloom.operators.history import best_epochs, epoch_history
from tallyloom.runtime.small import create_local_df
from tests.support import evaluate, collect_sorted_rows


@pytest.fixture
def verdicts(spark):
    """Return six predictions in which class 2 is never predicted."""
    rows = zip(range(6), [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0], [1, 0, 1, 1, 0, 0])
    return create_local_df(spark, rows, "id int, label int, pred int, attacked int")


def collect_split_assignments(df, seed=42):
    split_col = datasets.split_exact(
        df, "id", {"train": 0.7, "valid": 0.15}, "test", seed
    )
    return dict(df.select("id", split_col).collect())


@pytest.mark.parametrize(
    ("n", "sizes"), [(90, (62, 13, 15)), (2, (1, 0, 1)), (1, (0, 0, 1)), (0, (0, 0, 0))]
)
def test_split_sizes_are_exact(spark, n, sizes):
    split_counts = Counter(collect_split_assignments(spark.range(n)).values())
    assert (split_counts["train"], split_counts["valid"], split_counts["test"]) == sizes


def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark, as_if_large):
    df = spark.range(200)
    assert (
        collect_split_assignments(df)
        == collect_split_assignments(df.orderBy(F.desc("id")).repartition(7))
        != collect_split_assignments(df, seed=1)
    )


def test_single_split_can_contain_all_rows(spark):
    df = spark.range(5).selectExpr("id", "'train' AS split")
    assert collect_sorted_rows(
        datasets.hold_out_validation(df, "id", 1.0)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_splits_match_with_and_without_key_sampling(spark, partitions):
    df = spark.range(60).selectExpr("id", "nullif(id % 50, 3) AS key")
    fractions = {"train": 0.7, "valid": 0.15}
    sampled_split, unsampled_split = (
        datasets.split_exact(df, "key", fractions, "test", partitions=n)
        for n in (None, partitions)
    )
    assert collect_sorted_rows(df.select("id", unsampled_split)) == collect_sorted_rows(
        df.select("id", sampled_split)
    )


def test_shuffled_batches_are_uncorrelated_with_key(spark):
    batched_df = datasets.assign_batches(spark.range(2000), "id", 128, seed=3)
    assert collect_sorted_rows(datasets.row_counts(batched_df, "batch_id")) == [
        *((batch_id, 128) for batch_id in range(15)),
        (15, 80),
    ]
    assert abs(batched_df.corr("id", "batch_id")) < 0.08


def test_random_values_are_uniform_and_independent_across_streams(spark):
    joint_counts_df = datasets.row_counts(
        spark.range(9000), random_below(3, 1, "x", "id"), random_below(3, 1, "y", "id")
    )
    assert [n for *_, n in collect_sorted_rows(joint_counts_df)] == pytest.approx(
        [1000] * 9, abs=120
    )


def test_unknown_labels_map_to_null(spark):
    assert [evaluate(spark, label_name(F.lit(code), "ab")) for code in (-1, 1, 2)] == [
        None,
        "b",
        None,
    ]
    assert [evaluate(spark, label_code(F.lit(name), "ab")) for name in "az"] == [
        0,
        None,
    ]


def test_class_weights(verdicts):
    expected_weights = [(0, 3, 0.5), (1, 2, 0.75), (2, 1, 1.5), (3, 0, None)]
    assert (
        collect_sorted_rows(datasets.class_weights(verdicts, "label", 4))
        == expected_weights
    )


def test_classification_report_and_averaged_metrics(verdicts):
    assert collect_sorted_rows(metrics.accuracy(verdicts)) == [(6, 0.5)]
    expected_report = [
        (0, 3, 4, 0.5, 2 / 3, 4 / 7),
        (1, 2, 2, 0.5, 0.5, 0.5),
        (2, 1, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(metrics.classification_report(verdicts)) == expected_report
    )
    assert [n for *_, n in collect_sorted_rows(metrics.confusion_matrix(verdicts))] == [
        2,
        1,
        0,
        1,
        1,
        0,
        1,
        0,
        0,
    ]
    macro, weighted = collect_sorted_rows(metrics.averaged_metrics(verdicts))
    assert macro == pytest.approx(
        ("macro", 6, 0.5, 0.333333, 0.388889, 0.357143), abs=1e-6
    )

    mllib_input_df = verdicts.selectExpr(
        "double(label) AS label", "double(pred) AS prediction"
    )
    metric_names = ("weightedPrecision", "weightedRecall", "f1")
    mllib_metrics = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(mllib_input_df)
        for name in metric_names
    ]
    assert weighted[3:] == pytest.approx(mllib_metrics)


def test_prediction_flips_and_targeted_success_rate(verdicts):
    attacked_df = verdicts.selectExpr("id", "attacked AS pred")
    assert collect_sorted_rows(
        predictions.find_prediction_flips(verdicts, attacked_df, ["id"])
    ) == [(0, 1, 0)]
    outcomes_df = verdicts.selectExpr(
        "label", "1 AS target", "pred AS pred_before", "attacked AS pred_after"
    )
    rates_df = predictions.targeted_success_rate(
        outcomes_df.filter("label != target"), ["label"]
    )
    assert collect_sorted_rows(rates_df) == [(0, 2, 1, 50.0), (2, 0, 0, 0.0)]


def test_cross_entropy_skips_ignored_labels_and_is_stable_for_large_logits(spark):
    rows = [(0, [0.0, 0.0]), (1, [5000.0, 0.0]), (-100, [1.0, 2.0])]
    logits_df = create_local_df(spark, rows, "label int, scores array<double>")
    loss = metrics.cross_entropy(
        logits_df, weight=F.expr("IF(label = 0, 3D, 1D)")
    ).first()
    assert tuple(loss) == pytest.approx(
        (2, (math.log(2) + 5000) / 2, (3 * math.log(2) + 5000) / 4)
    )


def test_score_functions(spark):
    assert evaluate(spark, scores.predicted_class(F.lit([1.0, 3.0, 3.0]))) == 1
    assert evaluate(spark, scores.confidence(F.lit([1e300, 1e300]))) == 0.5
    assert evaluate(spark, scores.scale_heatmap(F.lit([1.0, 2.0, 3.0]))) == [
        0,
        127,
        255,
    ]
    values = F.lit([0.5, 0.99, 0.2])
    gradient = F.lit([-3.0, 2.0, 0.0])
    assert evaluate(
        spark, scores.sign_perturb(values, gradient, 0.03, (0, 1))
    ) == pytest.approx([0.47, 1, 0.2])
    targeted_values = scores.sign_perturb(values, gradient, 0.03, (0, 1), targeted=True)
    assert evaluate(spark, targeted_values) == pytest.approx([0.53, 0.96, 0.2])


def test_best_epochs_treats_reordered_losses_as_tied(spark):
    assert 0.3 + 0.2 + 0.1 < 0.1 + 0.2 + 0.3
    losses_by_epoch = [[0.9], [0.1, 0.2, 0.3], [0.3, 0.2, 0.1], [0.8], [0.1]]
    rows = [
        ("run", epoch, "valid", loss, None, 8)
        for epoch, losses in enumerate(losses_by_epoch, 1)
        for loss in losses
    ]
    log_df = create_local_df(
        spark,
        rows,
        "run string, epoch int, split string, loss double, correct bigint, total bigint",
    )
    assert collect_sorted_rows(
        best_epochs(epoch_history(log_df)).select("epoch", "is_best")
    ) == [(1, False), (2, False), (5, True)]
