"""Jobs for preparing face images, training emotion classifiers and evaluating their adversarial robustness.

Input can be in any format supported by ``read_faces``. ``multi_line`` allows line breaks in quoted CSV fields.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import augment
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.images import (
    normalize,
    to_grayscale,
    to_pixel_values,
    to_tensor,
)
from tallyloom.functions.labels import label_code
from tallyloom.functions.scores import predicted_class
from tallyloom.jobs.output import job_output
from tallyloom.jobs.training_results import (
    keep_best_checkpoints,
    write_model,
    write_test_reports,
)
from tallyloom.models.attacks import evaluate_fgsm_attack
from tallyloom.models.network import Network
from tallyloom.models.pictures import Backbone
from tallyloom.models.store import load_network
from tallyloom.models.training import run_gradient_descent, history_table, train
from tallyloom.operators.datasets import (
    assign_batches,
    lookup_class_weight,
    hold_out_validation,
    row_counts,
)
from tallyloom.operators.metrics import (
    averaged_metrics,
    confusion_matrix,
    cross_entropy,
)
from tallyloom.operators.predictions import classify, targeted_success_rate
from tallyloom.runtime.parallel import get_expansion_partitions
from tallyloom.runtime.paths import check_paths
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import materialize
from tallyloom.sources.faces import (
    EMOTIONS,
    NUM_PIXELS,
    IMAGE_SIZE,
    decode_faces,
    face_image,
    face_tensor,
    read_face_csv,
    read_faces,
    filter_rejected_faces,
    filter_valid_faces,
)
from tallyloom.sources.image_folders import read_class_folders, write_class_folders

# Hidden layer sizes of the classification head trained on frozen backbone features.
HEAD_LAYERS = (64, 32)


def ingest_faces(
    spark: SparkSession, csv: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Validate a CSV of pixel strings and write the images partitioned by split and class name.

    Writes ``images`` and ``rejects``. Reruns overwrite both, so they never create duplicates.
    """
    with job_output(spark, output, csv, rerun_by="ingest_faces") as out:
        decoded_df = materialize(decode_faces(read_face_csv(spark, csv, multi_line)))
        out.quarantine(filter_rejected_faces(decoded_df))
        images_df = filter_valid_faces(decoded_df).select(
            "row_id",
            "split",
            "class_name",
            to_pixel_values(face_image()).alias("pixels"),
        )
        return out.table("images", images_df, ["split", "class_name"])


def export_face_files(
    spark: SparkSession, faces: str, output: str, multi_line: bool = False
) -> DataFrame:
    """Export valid faces as PNG files in directories by split and class name, and read them back."""
    check_paths(spark, [faces], output)
    write_class_folders(
        filter_valid_faces(read_faces(spark, faces, multi_line)),
        face_image(),
        "row_id",
        output,
    )
    return read_class_folders(spark, output)


def prepare_faces(
    spark: SparkSession,
    faces: str,
    output: str,
    batch_size: int = 64,
    recipe: str = "none",
    multi_line: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write faces as normalized three-channel tensors in shuffled batches.

    Holds out 20% of the training rows for validation and augments the rest according to ``recipe`` ('affine', 'noise'
    or 'none'). Labels index the class names alphabetically, as in an image folder dataset. Tensors are only built at
    write time, so each face stays 2304 bytes during the shuffle. Writes ``dataset`` (partitioned by split),
    ``class_index``, ``rejects`` and ``split_sizes``.
    """
    image = augment.get_augmentation(recipe, IMAGE_SIZE)(
        face_image(), augment.training_seed("row_id", seed)
    )
    with job_output(spark, output, faces) as out:
        class_names = sorted(EMOTIONS)
        out.report(
            "class_index",
            create_local_df(
                spark, enumerate(class_names), "label int, class_name string"
            ),
        )
        decoded_df = materialize(read_faces(spark, faces, multi_line))
        out.quarantine(filter_rejected_faces(decoded_df))
        split_df = hold_out_validation(
            filter_valid_faces(decoded_df), "row_id", seed=seed
        )
        out.report("split_sizes", row_counts(split_df, "split"))
        dataset_df = assign_batches(
            split_df,
            "row_id",
            batch_size,
            ["split"],
            seed,
            get_expansion_partitions(split_df),
        ).select(
            "row_id",
            "split",
            "batch_id",
            label_code(F.col("class_name"), class_names).alias("label"),
            face_tensor(image).alias("tensor"),
        )
        return out.table("dataset", dataset_df, ["split"])


def train_emotions(
    spark: SparkSession,
    faces: str,
    output: str,
    epochs: int = 27,
    multi_line: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a class-weighted emotion classifier and evaluate its best checkpoints by loss and by accuracy.

    Writes ``checkpoints`` and ``history``, plus ``scores``, ``loss``, ``metrics`` and ``confusion`` for the
    test split.
    """
    with job_output(spark, output, faces) as out:
        split_df = hold_out_validation(
            materialize(filter_valid_faces(read_faces(spark, faces, multi_line))),
            "row_id",
            seed=seed,
        )
        weight = lookup_class_weight(
            F.col("emotion"),
            split_df.filter("split = 'train'"),
            "emotion",
            len(EMOTIONS),
        )
        columns = {
            "features": to_tensor(normalize(face_image())),
            "label": F.col("emotion"),
            "weight": weight,
        }
        examples_df = materialize(
            split_df.filter("split != 'test'").withColumns(columns).drop("grey")
        )
        history = train(
            examples_df,
            Network.untrained(NUM_PIXELS, EMOTIONS),
            epochs,
            penalty=1e-2,
            checkpoints=4,
        )
        best_models = keep_best_checkpoints(out, history, "faces")

        logits = [
            network.scores("grey").alias(criterion)
            for criterion, network in best_models.items()
        ]
        scores_df = out.table(
            "scores",
            split_df.filter("split = 'test'").select("row_id", "emotion", *logits),
        )
        predictions_df = scores_df.unpivot(
            "emotion", list(best_models), "checkpoint", "scores"
        ).withColumns({"label": F.col("emotion"), "pred": predicted_class("scores")})
        out.report("loss", cross_entropy(predictions_df, ["checkpoint"], weight))
        out.report("metrics", averaged_metrics(predictions_df, ["checkpoint"]))
        out.report("confusion", confusion_matrix(predictions_df, ["checkpoint"]))
        return scores_df.select(
            "row_id",
            "emotion",
            *(
                predicted_class(criterion).alias(f"pred_{criterion}")
                for criterion in best_models
            ),
        )


def fit_emotion_head(
    spark: SparkSession,
    faces: str,
    output: str,
    steps: int = 20,
    rate: float = 0.01,
    multi_line: bool = False,
) -> DataFrame:
    """Fit a class-weighted linear emotion model with full-batch gradient descent and return the loss per step.

    Training is deterministic, so the result is the same on any cluster. Writes ``model`` and ``history``.
    """
    with job_output(spark, output, faces) as out:
        train_df = materialize(
            filter_valid_faces(read_faces(spark, faces, multi_line)).filter(
                "split = 'train'"
            )
        )
        weight = lookup_class_weight(
            F.col("emotion"), train_df, "emotion", len(EMOTIONS)
        )
        examples_df = train_df.withColumns(
            {"features": F.col("grey"), "label": F.col("emotion"), "weight": weight}
        )
        history = list(
            run_gradient_descent(
                examples_df, Network.untrained(NUM_PIXELS, EMOTIONS), steps, rate
            )
        )
        write_model(out, history, "faces")
        return history_table(spark, history).selectExpr("epoch AS step", "loss")


def transfer_emotions(
    spark: SparkSession,
    faces: str,
    models: str,
    output: str,
    model: str = "signs",
    multi_line: bool = False,
) -> DataFrame:
    """Train an emotion classifier using a saved model as a frozen backbone, and classify every face.

    The saved model must take square color images. See ``train_on_backbone`` for the outputs, or to use another
    backbone.
    """
    check_paths(spark, [models], output, may_exist=True)
    network = load_network(spark, models, model)
    backbone = Backbone(network, side=math.isqrt(network.sizes[0] // 3))
    return train_on_backbone(spark, faces, backbone, output, multi_line=multi_line)


def train_on_backbone(
    spark: SparkSession,
    faces: str,
    backbone: Backbone,
    output: str,
    epochs: int = 45,
    multi_line: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extract frozen backbone features once per face and train an emotion head with two hidden layers on them.

    Writes ``predictions`` (with features), ``model``, ``history``, and the test ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, faces) as out:
        features = backbone.features(to_grayscale(face_image(), channels=3)).alias(
            "features"
        )
        features_df = filter_valid_faces(read_faces(spark, faces, multi_line)).select(
            "row_id", "split", "emotion", features
        )
        split_df = hold_out_validation(materialize(features_df), "row_id", seed=seed)
        initial_network = Network.untrained(
            len(backbone.model.class_names), EMOTIONS, HEAD_LAYERS, seed
        )
        head = write_model(
            out,
            train(
                split_df.withColumnRenamed("emotion", "label"), initial_network, epochs
            ),
            "emotion_head",
        )
        predictions_df = out.table(
            "predictions",
            classify(split_df, "features", head).drop("scores", "confidence"),
        )
        write_test_reports(out, predictions_df.filter("split = 'test'"), "emotion")
        return predictions_df


def attack_emotions(
    spark: SparkSession,
    faces: str,
    models: str,
    output: str,
    source: int = 2,
    target: int = 3,
    epsilon: float = 0.03,
    model: str = "faces",
    multi_line: bool = False,
) -> DataFrame:
    """Measure the success rate of a targeted FGSM attack from one emotion to another on the test split.

    ``epsilon`` is relative to pixel values in [-1, 1]. Writes ``outcomes``: each face's predicted class before and
    after the attack.
    """
    with job_output(spark, output, faces, models) as out:
        source_class_df = filter_valid_faces(
            read_faces(spark, faces, multi_line)
        ).filter(f"split = 'test' AND emotion = {source:d}")
        outcomes_df = evaluate_fgsm_attack(
            source_class_df.selectExpr(
                "row_id", "grey", "emotion AS label", f"{target:d} AS target"
            ),
            keep=["row_id", "label", "target"],
            features=F.col("grey"),
            label="target",
            network=load_network(spark, models, model),
            epsilons=[epsilon],
            bounds=(-1, 1),
            targeted=True,
        )
        return targeted_success_rate(out.table("outcomes", outcomes_df))
