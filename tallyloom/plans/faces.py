"""Image ingestion, dataset, augmentation and emotion model plans for ``face_rows``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import augment
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.images import to_pixel_values
from tallyloom.jobs import faces as jobs
from tallyloom.models.attacks import EPSILONS, evaluate_fgsm_attack
from tallyloom.models.network import Model, Network
from tallyloom.models.store import load_network
from tallyloom.operators import datasets
from tallyloom.operators.predictions import classify
from tallyloom.plans.files import run_on_tables
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.storage import materialize, new_scratch_path
from tallyloom.sources import faces
from tallyloom.sources.faces import EMOTIONS, IMAGE_SIZE, face_image
from tallyloom.sources.image_folders import image_decoding_settings
from tallyloom.sources.tables import read_table, table_path


def _read_decoded_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return faces.decode_faces(read_table(spark, data_dir, "face_rows"))


def _read_valid_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return faces.filter_valid_faces(_read_decoded_faces(spark, data_dir))


def _load_saved_model(spark: SparkSession, data_dir: str) -> Network:
    return load_network(spark, table_path(data_dir, "head_weights"), "faces")


def _augment_faces(valid: DataFrame, recipe: str, seed: int) -> DataFrame:
    row_seed = augment.training_seed("row_id", seed)
    tensor = faces.face_tensor(
        augment.get_augmentation(recipe, IMAGE_SIZE)(face_image(), row_seed)
    )
    affine_params = (
        augment.sample_affine_params(row_seed, IMAGE_SIZE) if recipe == "affine" else []
    )
    return valid.select(
        "row_id",
        "emotion",
        row_seed.isNotNull().alias("augmented"),
        *affine_params,
        tensor.alias("tensor")
    )


def face_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid images from the face CSV into directories by split and class."""
    csv_path = new_scratch_path(spark, "face_csv")
    faces.write_face_csv(
        repartition_small_scan(read_table(spark, data_dir, "face_rows")), csv_path
    )
    return jobs.ingest_faces(
        spark, csv_path, new_scratch_path(spark, "faces"), multi_line=True
    )


def face_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the faces as three-channel tensors, with an 80/20 train/validation split and batches of 64."""
    return run_on_tables(jobs.prepare_faces, spark, data_dir, "face_rows")


def face_emotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an emotion classifier and score the test faces with its two best checkpoints."""
    return run_on_tables(jobs.train_emotions, spark, data_dir, "face_rows")


def face_head_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss of a class-weighted linear classifier over 20 steps of full-batch gradient descent."""
    return run_on_tables(jobs.fit_emotion_head, spark, data_dir, "face_rows")


def supplied_backbone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract face features with the frozen sign model and predict emotions with a classifier trained on them."""
    return run_on_tables(
        jobs.transfer_emotions, spark, data_dir, "face_rows", "head_weights"
    )


def face_targeted_attack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the success rate of a targeted Fear-to-Happy attack on the saved model, using the test faces."""
    return run_on_tables(
        jobs.attack_emotions, spark, data_dir, "face_rows", "head_weights"
    )


def class_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the faces as a directory tree of PNG files and read labels and pixels back from that tree alone."""
    files_df = run_on_tables(jobs.export_face_files, spark, data_dir, "face_rows")
    with image_decoding_settings(spark):
        decoded_df = materialize(files_df)
    return decoded_df.select(
        F.col("name").cast("bigint").alias("row_id"),
        "split",
        "class_name",
        "class_index",
        "image.height",
        "image.width",
        to_pixel_values(F.col("image")).alias("pixels"),
    )


def face_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cannot be decoded as a labelled 48x48 image, with the rejection reason."""
    return faces.filter_rejected_faces(_read_decoded_faces(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per split and emotion, with the imbalance ratio relative to the largest class."""
    return datasets.class_distribution(
        _read_valid_faces(spark, data_dir), ["train", "test"], EMOTIONS
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss weights that offset the class imbalance in the training faces."""
    return datasets.class_weights(
        _read_valid_faces(spark, data_dir).filter("split = 'train'"),
        "emotion",
        len(EMOTIONS),
    )


def first_faces_per_class(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first ``k`` images for each label code, including unknown codes."""
    images_df = _read_decoded_faces(spark, data_dir).filter(
        "grey IS NOT NULL AND emotion IS NOT NULL"
    )
    first_k_df = datasets.first_k_per_class(images_df, ["emotion"], "row_id", k)
    return first_k_df.select(
        "emotion", "pos", "row_id", to_pixel_values(face_image()).alias("pixels")
    )


def random_faces_per_class(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample ``k`` training faces per emotion, to inspect the data without bias towards the first rows."""
    train_df = _read_valid_faces(spark, data_dir).filter("split = 'train'")
    sampled_df = datasets.sample_k_per_class(
        train_df, ["class_name"], ["row_id"], k, seed
    )
    return sampled_df.select(
        "class_name", "pos", "row_id", to_pixel_values(face_image()).alias("pixels")
    )


def face_random_flip_cutout(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply random horizontal flips and cutout to training faces and return all faces with the sampled parameters."""
    flipped, holes = augment.sample_flip_and_cutout_params(
        F.col("split") == "train", "row_id", IMAGE_SIZE, seed
    )
    faces_df = _read_valid_faces(spark, data_dir).withColumns(
        {"flipped": flipped, "holes": holes}
    )
    pixels = to_pixel_values(augment.flip_and_cutout(face_image(), "flipped", "holes"))
    return faces_df.select("row_id", "flipped", "holes", pixels.alias("pixels"))


def face_augment_affine(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all faces as normalized tensors, with the sampled augmentation parameters.

    Training faces get random lighting changes, affine transforms and horizontal flips.
    """
    return _augment_faces(_read_valid_faces(spark, data_dir), "affine", seed)


def face_augment_noise(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all faces as normalized tensors, using the noise augmentation recipe.

    Training faces randomly get horizontal flips, cutout, noise, lighting changes and warps.
    """
    return _augment_faces(_read_valid_faces(spark, data_dir), "noise", seed)


def face_scoring(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return each face's predicted emotion and its probability, using the saved model by default."""
    scored_df = classify(
        _read_valid_faces(spark, data_dir),
        "grey",
        model or _load_saved_model(spark, data_dir),
    )
    return scored_df.select("row_id", "emotion", "pred", "confidence")


def adversarial_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an FGSM adversarial example per test face and epsilon, with the saved model's predictions."""
    return evaluate_fgsm_attack(
        _read_valid_faces(spark, data_dir).filter("split = 'test'"),
        keep=["row_id", "emotion"],
        features=F.col("grey"),
        label="emotion",
        network=_load_saved_model(spark, data_dir),
        epsilons=EPSILONS,
        bounds=(0, 1),
        with_inputs=True,
    ).selectExpr(
        "row_id",
        "epsilon",
        "emotion",
        "pred_before",
        "pred_after",
        "perturbed AS image",
    )
