"""Jobs for preparing road-sign images, training classifiers and evaluating their adversarial robustness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import images
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.jobs.output import JobOutput, job_output
from tallyloom.jobs.training_results import write_model, write_test_reports
from tallyloom.models.attacks import EPSILONS, evaluate_fgsm_attack
from tallyloom.models.network import Network
from tallyloom.models.pictures import activation_map, overlay_heatmap, unpool_network
from tallyloom.models.store import load_network
from tallyloom.models.training import train
from tallyloom.operators.datasets import row_counts, validation_split
from tallyloom.operators.predictions import (
    classify,
    filter_confidence,
    robustness_report,
)
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.paths import check_paths
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import materialize
from tallyloom.sources.image_folders import write_class_folders
from tallyloom.sources.signs import (
    IMAGE_SIZE,
    NUM_SIGN_CLASSES,
    model_input,
    sign_rejection_reason,
    sign_image,
    filter_valid_signs,
    filter_valid_images,
)
from tallyloom.sources.tables import read_with_schema

CLASS_NAMES = tuple(str(label) for label in range(NUM_SIGN_CLASSES))
# Pooling window size for the pixel model. Pixels in a window share weights, which cuts training cost to a quarter.
POOL_SIZE = 2
# Frozen features are mean colors over a grid, computed at the input size of common pretrained networks.
BACKBONE_SIDE = 224
BACKBONE_GRID = 7
# Hidden layer sizes of the classification head trained on the frozen features.
HEAD_LAYERS = (256, 128)


def prepare_signs(
    spark: SparkSession, signs: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Convert images of any size to normalized 32x32 tensors, holding out 20% of the training rows for validation.

    Writes ``dataset`` (partitioned by new split), ``rejects`` and ``split_sizes``.
    """
    with job_output(spark, output, signs) as out:
        source_df = read_with_schema(spark, signs, "sign_images")
        images_df = repartition_small_scan(filter_valid_signs(source_df)).withColumn(
            "new_split", _validate_and_split(out, source_df, seed)
        )
        tensor = images.to_tensor(model_input()).alias("tensor")
        dataset_df = out.table(
            "dataset",
            images_df.select("image_id", "new_split", "label", tensor),
            ["new_split"],
        )
        out.report("split_sizes", row_counts(dataset_df, "new_split"))
        return dataset_df


def export_sign_files(spark: SparkSession, signs: str, output: str) -> DataFrame:
    """Export valid images as PNG files in directories by split and label, and return the file count."""
    check_paths(spark, [signs], output)
    images_df = repartition_small_scan(
        filter_valid_signs(read_with_schema(spark, signs, "sign_images"))
    ).withColumnRenamed("label", "class_name")
    return create_local_df(
        spark,
        [(write_class_folders(images_df, sign_image(), "image_id", output),)],
        "files bigint",
    )


def train_signs(
    spark: SparkSession,
    signs: str,
    output: str,
    epochs: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a road-sign classifier on 32x32 images and score the test split.

    Writes ``predictions``, ``rejects``, ``model``, ``history``, ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, signs) as out:
        examples_df = _prepare_examples(
            out,
            signs,
            images.to_tensor(images.average_pool(model_input(), POOL_SIZE)),
            seed,
        )
        *earlier_epochs, last_epoch = train(
            examples_df,
            Network.untrained(3 * (IMAGE_SIZE // POOL_SIZE) ** 2, CLASS_NAMES),
            epochs,
            penalty=3e-4,
        )
        write_model(
            out,
            [
                *earlier_epochs,
                last_epoch._replace(
                    network=unpool_network(last_epoch.network, IMAGE_SIZE, POOL_SIZE)
                ),
            ],
            "signs",
        )
        return _evaluate_model(out, last_epoch.network, examples_df)


def train_sign_head(
    spark: SparkSession,
    signs: str,
    output: str,
    epochs: int = 36,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a classification head with two hidden layers on frozen image features and score the test split.

    Writes ``predictions``, ``rejects``, ``model``, ``history``, ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, signs) as out:
        examples_df = _prepare_examples(
            out, signs, extract_pooled_features(sign_image()), seed
        )
        history = train(
            examples_df,
            Network.untrained(3 * BACKBONE_GRID**2, CLASS_NAMES, HEAD_LAYERS, seed),
            epochs,
        )
        return _evaluate_model(out, write_model(out, history, "sign_head"), examples_df)


def explain_signs(
    spark: SparkSession,
    signs: str,
    models: str,
    output: str,
    max_confidence: float = 0.95,
    model: str = "signs",
) -> DataFrame:
    """Compute activation maps for a saved linear sign model's low-confidence test predictions.

    Writes ``maps``: each ``heatmap`` with ``rgb``, a 50/50 blend of the resized image and the colorized heatmap.
    """
    with job_output(spark, output, signs, models) as out:
        network = load_network(spark, models, model)
        test_df = repartition_small_scan(
            filter_valid_images(read_with_schema(spark, signs, "sign_images")).filter(
                "split = 'test'"
            )
        )
        scored_df = classify(
            test_df, images.to_tensor(model_input(), element="double"), network
        )
        heatmap = images.to_tensor(
            activation_map(network, model_input(), "pred"), element="double"
        )
        heatmaps_df = filter_confidence(
            scored_df, max_confidence, confident=False
        ).withColumn("heatmap", heatmap)
        overlay = overlay_heatmap(images.resize(sign_image(), IMAGE_SIZE), "heatmap")[
            "data"
        ].alias("rgb")
        return out.table(
            "maps",
            heatmaps_df.select(
                "image_id", "label", "pred", "confidence", "heatmap", overlay
            ),
        )


def attack_signs(
    spark: SparkSession, signs: str, models: str, output: str, model: str = "signs"
) -> DataFrame:
    """Measure a saved sign model's accuracy and F1 under FGSM attacks with increasing epsilon.

    Writes ``outcomes``, ``flipped`` (newly misclassified images with their true and predicted class) and ``report``.
    """
    with job_output(spark, output, signs, models) as out:
        attack_df = evaluate_fgsm_attack(
            repartition_small_scan(
                filter_valid_signs(
                    read_with_schema(spark, signs, "sign_images")
                ).filter("split = 'test'")
            ),
            keep=["image_id", "label"],
            features=images.to_tensor(model_input(), element="double"),
            label="label",
            network=load_network(spark, models, model),
            epsilons=(0, *EPSILONS),
            bounds=(0, 1),
        )
        outcomes_df = out.table("outcomes", attack_df).withColumnRenamed(
            "pred_after", "pred"
        )
        is_flipped = F.expr("pred_before = label AND pred != label")
        out.report("flipped", outcomes_df.filter(is_flipped).drop("pred_before"))
        flip_counts_df = outcomes_df.groupBy("epsilon").agg(
            F.count_if(is_flipped).alias("flipped")
        )
        return out.table(
            "report",
            robustness_report(outcomes_df, ["epsilon"]).join(flip_counts_df, "epsilon"),
        )


def extract_pooled_features(image: Column) -> Column:
    """Extract 147 features by bilinear resizing, per-channel average pooling to a 7x7 grid and normalization."""
    pooled = images.resize(image, BACKBONE_SIDE, "bilinear", BACKBONE_GRID)
    return images.to_tensor(
        images.normalize(pooled, images.IMAGENET_MEAN, images.IMAGENET_STD)
    )


def _validate_and_split(out: JobOutput, source: DataFrame, seed: int) -> Column:
    """Quarantine invalid images and return the split column for the rest, with a validation set held out.

    Validity depends on the length of the wide ``rgb`` column, so it is computed once and materialized.
    """
    flagged_df = source.withColumn("reason", sign_rejection_reason())
    validated_df = materialize(
        flagged_df.withColumn("rgb", F.when(F.isnotnull("reason"), F.col("rgb")))
    )
    out.quarantine(validated_df.filter("reason IS NOT NULL"))
    return validation_split(
        validated_df.filter("reason IS NULL"), "image_id", seed=seed
    )


def _prepare_examples(
    out: JobOutput, signs: str, features: Column, seed: int
) -> DataFrame:
    source_df = read_with_schema(out.spark, signs, "sign_images")
    split_future = out.start(_validate_and_split, out, source_df, seed)
    features_df = materialize(
        repartition_small_scan(filter_valid_signs(source_df)).select(
            "image_id", "split", "label", features.alias("features")
        )
    )
    return features_df.withColumn("split", split_future.result())


def _evaluate_model(
    out: JobOutput, network: Network, examples_df: DataFrame
) -> DataFrame:
    scored_df = classify(examples_df.filter("split = 'test'"), "features", network)
    predictions_df = out.table(
        "predictions", scored_df.select("image_id", "label", "pred", "confidence")
    )
    write_test_reports(out, predictions_df)
    return predictions_df
