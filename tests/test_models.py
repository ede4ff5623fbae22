"""Tests for model training, scoring and adversarial attacks."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from tallyloom.jobs.faces import attack_emotions, fit_emotion_head, train_on_backbone
from tallyloom.jobs.output import job_output
from tallyloom.jobs.reviews import prepare_reviews, score_token_ids
from tallyloom.jobs.signs import explain_signs
from tallyloom.jobs.training_results import keep_best_checkpoints
from tallyloom.models import training
from tallyloom.models.attacks import EPSILONS, evaluate_fgsm_attack
from tallyloom.models.network import (
    DenseBatch,
    ExternalModel,
    Network,
    log_softmax_rows,
)
from tallyloom.models.pictures import Backbone
from tallyloom.models.store import load_network, save_network
from tallyloom.models.training import Epoch, SplitMetrics
from tallyloom.operators.predictions import classify
from tallyloom.plans import faces, signs
from tallyloom.runtime.small import create_local_df
from tallyloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import collect_by_key, read_output_lines, collect_sorted_rows


@pytest.fixture
def deep():
    network = Network.untrained(5, ["a", "b", "c"], hidden=(8, 6))
    return replace(network, parameters=network.parameters + 0.05)


@pytest.fixture
def quadrants(spark):
    """Return an XOR dataset: points labeled by quadrant parity, which is not linearly separable."""
    points = np.random.default_rng(0).uniform(-1, 1, (1200, 2))
    rows = [
        (i, ["train", "train", "valid", "test"][i % 4], p, int(p.prod() > 0))
        for i, p in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "id int, split string, features array<double>, label int"
    )


def compute_numerical_gradient(func, x):
    return np.array(
        [(func(x + step) - func(x - step)) / 2e-6 for step in 1e-6 * np.eye(len(x))]
    )


def test_fgsm_follows_input_gradient_through_hidden_layers(spark, deep):
    x = np.array([0.3, -0.8, 0.5, 0.1, 0.6])
    gradient = compute_numerical_gradient(
        lambda point: -log_softmax_rows(deep.outputs(DenseBatch(point[None]))[-1])[
            0, 1
        ],
        x,
    )
    example_df = create_local_df(spark, [(x, 1)], "x array<double>, label int")
    attacked_df = evaluate_fgsm_attack(
        example_df, [], F.col("x"), "label", deep, [0.1], (-1, 1), with_inputs=True
    )
    assert_allclose(
        attacked_df.first()["perturbed"], x + 0.1 * np.sign(gradient), atol=1e-6
    )


def test_fgsm_handles_saturated_model_and_skips_zero_gradient_features(spark):
    head = Network((2, 3), np.array([9000, 0, -9000, 0.1, 0.1, 0.1, 0, 0, 0]), "abc")
    example_df = create_local_df(spark, [([0.5, 0.5], 0)], "x array<double>, label int")
    attacked_df = evaluate_fgsm_attack(
        example_df, [], F.col("x"), "label", head, [0.25], (-1, 1), with_inputs=True
    )
    assert attacked_df.first()["perturbed"] == [0.25, 0.5]


def test_network_save_load_round_trip(spark, tmp_path, deep):
    save_network(spark, deep, str(tmp_path / "model"), "deep")
    loaded = load_network(spark, str(tmp_path / "model"), "deep")
    assert (loaded.sizes, loaded.class_names) == (deep.sizes, deep.class_names)
    assert_array_equal(loaded.parameters, deep.parameters)
    with pytest.raises(ValueError, match="no model named 'other'"):
        load_network(spark, str(tmp_path / "model"), "other")


def test_mlp_learns_only_from_train_split_regardless_of_partitioning(quadrants):
    untrained = Network.untrained(2, "ab", hidden=(16, 16))
    shifted_df = quadrants.withColumn(
        "features", F.expr("array(100 + 5 * features[0], features[1])")
    )
    mislabeled_df = shifted_df.withColumn(
        "label", F.expr("IF(split = 'train', label, 1 - label)")
    )
    altered_df = mislabeled_df.filter("split = 'train' OR id < 600").repartition(3)
    baseline_history, altered_history = (
        training.train(df, untrained, 36) for df in (shifted_df, altered_df)
    )
    assert [epoch.number for epoch in baseline_history] == [4, 12, 36]
    assert (
        baseline_history[-1].fits["train"].loss < baseline_history[0].fits["train"].loss
    )
    assert baseline_history[-1].fits["valid"].accuracy > 0.9
    assert_array_equal(
        baseline_history[-1].network.parameters, altered_history[-1].network.parameters
    )


def test_sparse_feature_training_is_independent_of_partition_count(spark):
    def train_with_partitions(num_partitions):
        examples_df = spark.range(0, 640, 1, num_partitions).selectExpr(
            "'train' AS split", "array(int(id)) AS features", "int(id % 3) AS label"
        )
        return training.train(
            examples_df, Network.untrained(1000, "abc"), 3, penalty=1e-5, checkpoints=1
        )[-1]

    baseline, *results = map(train_with_partitions, (1, 8, 64))
    assert baseline.fits["train"].accuracy == 1
    for result in results:
        assert_allclose(
            result.network.parameters, baseline.network.parameters, atol=1e-8
        )


def test_model_trained_on_single_class_always_predicts_it(quadrants):
    (epoch,) = training.train(
        quadrants.withColumn("label", F.lit(1)), Network.untrained(2, "abc"), 1
    )
    assert epoch.fits["valid"] == pytest.approx((0, 1), abs=1e-9)


def test_full_batch_gradient_is_independent_of_partitioning(quadrants):
    untrained = Network.untrained(2, "ab")
    *_, baseline = training.run_gradient_descent(quadrants, untrained, 1, 0.5)
    *_, repartitioned = training.run_gradient_descent(
        quadrants.repartition(5), untrained, 1, 0.5
    )
    assert_allclose(
        repartitioned.network.parameters, baseline.network.parameters, atol=1e-12
    )
    assert repartitioned.fits["train"] == pytest.approx(baseline.fits["train"])


def test_checkpoints_are_saved_only_on_strict_improvement(spark, tmp_path):
    metrics = [
        SplitMetrics(0.9, 0.5),
        SplitMetrics(0.7, 0.8),
        SplitMetrics(0.7, 0.8),
        SplitMetrics(0.6, 0.7),
        SplitMetrics(0.6, 0.1),
    ]
    history = [
        Epoch(n, Network((1, 1), np.full(2, n), "a"), {"valid": m})
        for n, m in enumerate(metrics, 1)
    ]
    with job_output(spark, str(tmp_path / "out")) as output:
        best = keep_best_checkpoints(output, history, "model")
    assert {
        criterion: network.parameters[0] for criterion, network in best.items()
    } == {"by_loss": 4, "by_accuracy": 2}
    saved = sorted(
        f"{path.parent.name} {path.name[-1]}"
        for path in tmp_path.glob("out/checkpoints/*/*")
    )
    assert saved == [
        "by_accuracy 1",
        "by_accuracy 2",
        "by_loss 1",
        "by_loss 2",
        "by_loss 4",
    ]
    assert [
        json.loads(line)["loss"] for line in read_output_lines(tmp_path / "out/history")
    ] == [m.loss for m in metrics]


def test_full_batch_gradient_descent_matches_numpy(spark, small_dir):
    rows = [
        face
        for face in brute_force.load_faces(small_dir)
        if face["usage"] == "Training"
    ]
    x = np.array([[*row["x"], 1] for row in rows])
    y = np.array([row["emotion"] for row in rows])
    sample_weights = 1 / np.bincount(y)[y] / len(set(y))
    weights, losses = np.zeros((7, 2305)), []
    for _ in range(21):
        probs = np.array([brute_force.softmax(weights @ row) for row in x])
        losses.append(-sample_weights @ np.log(probs[range(len(y)), y]))
        weights -= 0.01 * ((probs - np.eye(7)[y]).T * sample_weights) @ x
    assert losses[0] == pytest.approx(math.log(7))
    assert_allclose(
        collect_sorted_rows(faces.face_head_descent(spark, small_dir)),
        list(enumerate(losses)),
        rtol=1e-9,
    )


def test_adversarial_faces(spark, small_dir):
    weights, bias = brute_force.load_head_weights(small_dir, "faces")
    test_faces = [
        face
        for face in brute_force.load_faces(small_dir)
        if face["usage"] != "Training"
    ]
    rows = collect_by_key(faces.adversarial_faces(spark, small_dir), 2)
    assert len(rows) == len(test_faces) * len(EPSILONS)
    for face in test_faces:
        direction = brute_force.gradient_sign(weights, bias, face["x"], face["emotion"])
        for epsilon in EPSILONS:
            row = rows[face["row_id"], epsilon]
            image = np.clip(face["levels"] / 255 + epsilon * direction, 0, 1)
            assert_allclose(row["image"], image, atol=1e-6)
            assert row["pred_before"] == np.argmax(weights @ face["x"] + bias)
            assert row["pred_after"] == np.argmax(weights @ (2 * image - 1) + bias)


def compute_targeted_attack_success(
    data_dir, weights, bias, source_class, target_class, epsilon
):
    inputs = [
        f["x"]
        for f in brute_force.load_faces(data_dir)
        if f["usage"] != "Training" and f["emotion"] == source_class
    ]
    eligible = [x for x in inputs if np.argmax(weights @ x + bias) == source_class]
    perturbed = [
        np.clip(
            x - epsilon * brute_force.gradient_sign(weights, bias, x, target_class),
            -1,
            1,
        )
        for x in eligible
    ]
    successes = sum(np.argmax(weights @ x + bias) == target_class for x in perturbed)
    return len(eligible), successes, 100 * successes / max(len(eligible), 1)


def test_targeted_attack(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        expected = compute_targeted_attack_success(
            data_dir, *brute_force.load_head_weights(data_dir, "faces"), 2, 3, 0.03
        )
        assert collect_sorted_rows(faces.face_targeted_attack_job(spark, data_dir)) == [
            expected
        ]


def test_targeted_attack_on_fitted_model(spark, data_root, tmp_path):
    input_path = table_path(data_root / "sf0.01", "face_rows")
    model_path = str(tmp_path / "fit/model")
    fit_emotion_head(spark, input_path, str(tmp_path / "fit"), steps=10)
    ((weights, bias),) = load_network(spark, model_path, "faces").layers()
    expected = compute_targeted_attack_success(
        data_root / "sf0.01", weights.T, bias, 3, 0, 0.05
    )
    assert expected[1] > 0
    assert collect_sorted_rows(
        attack_emotions(
            spark, input_path, model_path, str(tmp_path / "out"), 3, 0, 0.05
        )
    ) == [expected]


def test_sign_scoring(spark, small_dir):
    weights, bias = brute_force.load_head_weights(small_dir, "signs")
    rows = collect_by_key(signs.sign_scoring(spark, small_dir))
    samples = brute_force.load_sign_images(small_dir)
    assert len(rows) == len(samples)
    for sample in samples:
        row = rows[sample["image_id"]]
        probs = brute_force.softmax(
            weights @ brute_force.preprocess_sign(sample["planes"]) + bias
        )
        assert (row["pred"], row["confidence"]) == pytest.approx(
            (probs.argmax(), probs.max()), rel=1e-9
        )


def test_sign_robustness(spark, small_dir):
    weights, bias = brute_force.load_head_weights(small_dir, "signs")
    samples = [
        s
        for s in brute_force.load_sign_images(small_dir)
        if s["split"] == "test" and s["label"] in range(43)
    ]
    x = np.array([brute_force.preprocess_sign(s["planes"]) for s in samples])
    y = np.array([s["label"] for s in samples])
    directions = np.array(
        [brute_force.gradient_sign(weights, bias, *example) for example in zip(x, y)]
    )
    correct_before = (x @ weights.T + bias).argmax(axis=1) == y
    expected = []
    for epsilon in (0, *EPSILONS):
        pred = (
            (2 * np.clip((x + 1) / 2 + epsilon * directions, 0, 1) - 1) @ weights.T
            + bias
        ).argmax(axis=1)
        f1 = np.mean(
            [
                2
                * np.sum((y == c) & (pred == c))
                / (np.sum(y == c) + np.sum(pred == c))
                for c in y
            ]
        )
        expected.append(
            (
                epsilon,
                len(y),
                np.mean(pred == y),
                f1,
                np.sum(correct_before & (pred != y)),
            )
        )
    assert_allclose(
        collect_sorted_rows(signs.sign_robustness_job(spark, small_dir)), expected
    )


def test_face_scoring_with_external_model(spark, awkward_dir):
    model = ExternalModel(lambda: lambda x: x[:, :2], ["first pixel", "second pixel"])
    preds = dict(
        faces.face_scoring(spark, awkward_dir, model).select("row_id", "pred").collect()
    )
    assert preds == {
        face["row_id"]: face["x"][:2].argmax()
        for face in brute_force.load_faces(awkward_dir)
    }


def test_external_model_receives_padded_token_ids_in_order(
    spark, awkward_dir, tmp_path
):
    model = ExternalModel(
        lambda: lambda ids: ids[:, [0, 1, 255]], ["first", "second", "last"]
    )
    table_names = ("film_reviews", "word_pieces")
    output_dir = str(tmp_path / "out")
    dataset_df = prepare_reviews(
        spark, *(table_path(awkward_dir, name) for name in table_names), output_dir
    )
    prepared_preds = collect_by_key(classify(dataset_df, "token_ids", model))
    assert all(
        row["scores"] == [row["token_ids"][i] for i in (0, 1, 255)]
        for row in prepared_preds.values()
    )

    reviews_df, word_pieces_df = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    raw_preds = collect_by_key(
        score_token_ids(
            reviews_df,
            word_pieces_df,
            spark.read.parquet(f"{output_dir}/vocabulary"),
            model,
        )
    )
    assert raw_preds.keys() > prepared_preds.keys()
    assert all(
        raw_preds[key]["confidence"] == row["confidence"]
        for key, row in prepared_preds.items()
    )


def test_saved_sign_model_as_face_backbone(spark, awkward_dir):
    weights, bias = brute_force.load_head_weights(awkward_dir, "signs")
    rows = collect_by_key(faces.supplied_backbone_job(spark, awkward_dir))
    source_faces = brute_force.load_faces(awkward_dir)
    assert len(rows) == len(source_faces)
    for face in source_faces:
        row = rows[face["row_id"]]
        resized = brute_force.resize_planes(
            face["x"].reshape(1, 48, 48), 32, brute_force.linear
        )
        assert_allclose(
            row["features"], weights @ np.tile(resized.ravel(), 3) + bias, atol=1e-9
        )
        assert (row["split"] == "test") == (face["usage"] != "Training") and row[
            "pred"
        ] in range(7)


def test_backbone_defines_input_size_normalization_and_features(
    spark, awkward_dir, tmp_path
):
    channel_mean_model = ExternalModel(
        lambda: lambda x: x.reshape(len(x), 3, 8 * 8).mean(axis=2), "RGB"
    )
    backbone = Backbone(channel_mean_model, 8, brute_force.MEAN, brute_force.STD)
    input_path = table_path(awkward_dir, "face_rows")
    rows = collect_by_key(
        train_on_backbone(spark, input_path, backbone, str(tmp_path / "out"), epochs=2)
    )
    for face in brute_force.load_faces(awkward_dir):
        mean_intensity = (
            brute_force.resize_planes(
                face["levels"].reshape(1, 48, 48), 8, brute_force.linear
            ).mean()
            / 255
        )
        assert_allclose(
            rows[face["row_id"]]["features"],
            (mean_intensity - brute_force.MEAN) / brute_force.STD,
        )


def test_activation_maps_for_low_confidence_signs(spark, small_dir, tmp_path):
    weights, bias = brute_force.load_head_weights(small_dir, "signs")
    input_paths = (
        table_path(small_dir, name) for name in ("sign_images", "head_weights")
    )
    rows = collect_by_key(explain_signs(spark, *input_paths, str(tmp_path / "out")))
    expected_ids = set()
    for sample in brute_force.load_sign_images(small_dir):
        x = brute_force.preprocess_sign(sample["planes"])
        probs = brute_force.softmax(weights @ x + bias)
        if sample["split"] == "test" and probs.max() <= 0.95:
            expected_ids.add(sample["image_id"])
            row = rows[sample["image_id"]]
            heatmap = np.maximum(
                (weights[probs.argmax()] * x).reshape(3, -1).sum(axis=0), 0
            )
            assert (row["pred"], row["confidence"]) == pytest.approx(
                (probs.argmax(), probs.max())
            )
            assert_allclose(
                row["heatmap"], (heatmap - heatmap.min()) / np.ptp(heatmap), atol=1e-9
            )
            peak_rgb = (
                127.5 * (x.reshape(3, -1)[:, heatmap.argmax()] + 1) + (127.5, 0, 0)
            ) / 2
            assert_allclose(
                np.reshape(list(row["rgb"]), (-1, 3))[heatmap.argmax()],
                peak_rgb,
                atol=0.51,
            )
    assert rows.keys() == expected_ids != set()
