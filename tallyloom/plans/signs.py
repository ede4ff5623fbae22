"""Preprocessing, classification and robustness plans for the ``sign_images`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions import images
from tallyloom.jobs import signs as jobs
from tallyloom.jobs.image_trees import prepare_image_tree
from tallyloom.models.network import Model
from tallyloom.models.store import load_network
from tallyloom.operators.datasets import sample_classes
from tallyloom.operators.predictions import classify
from tallyloom.plans.files import run_on_tables
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.signs import (
    model_input,
    sign_image,
    filter_valid_signs,
    filter_valid_images,
)
from tallyloom.sources.tables import read_table, table_path


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        filter_valid_images(read_table(spark, data_dir, "sign_images"))
    )


def sign_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images as normalized 32x32 tensors with an 80/20 train/validation split."""
    return run_on_tables(jobs.prepare_signs, spark, data_dir, "sign_images")


def image_tree_dataset_job(
    spark: SparkSession, data_dir: str, recipe: str = "affine"
) -> DataFrame:
    """Export the images to a PNG directory tree and build an augmented training set from those files only."""
    image_dir = new_scratch_path(spark, "sign_files")
    jobs.export_sign_files(spark, table_path(data_dir, "sign_images"), image_dir)
    dataset = prepare_image_tree(
        spark, image_dir, new_scratch_path(spark, "image_tree"), recipe
    )
    return dataset.select(
        dataset["name"].cast("bigint").alias("image_id"), *dataset.drop("name").columns
    )


def sign_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on pixel values and return its test set predictions."""
    return run_on_tables(jobs.train_signs, spark, data_dir, "sign_images")


def sign_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-layer head on frozen features and return its test set predictions."""
    return run_on_tables(jobs.train_sign_head, spark, data_dir, "sign_images").drop(
        "confidence"
    )


def sign_robustness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved sign model's accuracy, F1 and flipped predictions at each perturbation strength."""
    return run_on_tables(
        jobs.attack_signs, spark, data_dir, "sign_images", "head_weights"
    )


def sign_activation_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an activation map for each low-confidence test prediction of the saved sign model."""
    return run_on_tables(
        jobs.explain_signs, spark, data_dir, "sign_images", "head_weights"
    ).drop("rgb")


def sign_scoring(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return the predicted class and its probability for each valid image, using the saved model by default."""
    model = model or load_network(spark, table_path(data_dir, "head_weights"), "signs")
    scored_df = classify(
        _read_images(spark, data_dir),
        images.to_tensor(model_input(), element="double"),
        model,
    )
    return scored_df.select("image_id", "split", "label", "pred", "confidence")


def random_sign_classes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the first test image from each of ``k`` randomly sampled classes."""
    test_df = filter_valid_signs(read_table(spark, data_dir, "sign_images")).filter(
        "split = 'test'"
    )
    return sample_classes(
        test_df.select("label", "image_id", "height", "width"), "label", "image_id", k
    )


def sign_normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor with the ImageNet normalization pretrained networks expect."""
    tensor = images.to_tensor(
        images.normalize(sign_image(), images.IMAGENET_MEAN, images.IMAGENET_STD)
    )
    return _read_images(spark, data_dir).select(
        "image_id", "height", "width", tensor.alias("tensor")
    )


def denormalize_images(tensors_df: DataFrame) -> DataFrame:
    """Invert :func:`sign_normalize_channels`, replacing ``tensor`` with a channel-last ``image`` in [0, 1]."""
    normalized = images.from_tensor("tensor", tensors_df["height"], tensors_df["width"])
    image = images.denormalize(normalized, images.IMAGENET_MEAN, images.IMAGENET_STD)
    return tensors_df.withColumn(
        "image", images.to_tensor(image, channel_first=False)
    ).drop("tensor")


def sign_grayscale_resize(
    spark: SparkSession, data_dir: str, side: int = 48
) -> DataFrame:
    """Convert each image to the square grayscale format used by the face models."""
    grayscale = images.to_tensor(images.to_grayscale_square(sign_image(), side))
    return _read_images(spark, data_dir).select("image_id", grayscale.alias("grey"))


def sign_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip each image horizontally and return it as both interleaved bytes and channel planes."""
    return (
        _read_images(spark, data_dir)
        .withColumn("rgb", images.flip_horizontal(sign_image())["data"])
        .select(
            "image_id",
            "height",
            "width",
            "rgb",
            images.to_channel_first(sign_image()).alias("planes"),
        )
    )
