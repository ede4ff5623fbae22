"""Job for building a training dataset from a directory tree of image files from any source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import augment, images
from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.jobs.output import job_output
from tallyloom.operators.datasets import hold_out_validation, row_counts
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import materialize_with_totals
from tallyloom.sources.faces import IMAGE_SIZE, face_tensor
from tallyloom.sources.image_folders import image_decoding_settings, read_class_folders

# Approximate number of file names each task sorts when sampling the validation split.
KEYS_PER_TASK = 2**16


def prepare_image_tree(
    spark: SparkSession,
    tree: str,
    output: str,
    recipe: str = "affine",
    side: int = IMAGE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert images laid out as <split>/<class>/<name> to a dataset of square grayscale tensors.

    Images can be grayscale or color and of any size. Holds out 20% of the training rows for validation and augments
    the rest according to ``recipe``: 'affine' (sampled parameters are recorded), 'noise' or 'none'. Writes ``dataset``
    (partitioned by new split), ``class_index``, ``split_sizes`` and ``rejects`` (files that are not valid images).
    """
    augment_image = augment.get_augmentation(recipe, side)
    with job_output(spark, output, tree) as out:
        files_df = read_class_folders(spark, tree)
        classes = F.collect_set(F.struct("class_index", "class_name"))
        with image_decoding_settings(spark):
            decoded_df, totals = materialize_with_totals(
                files_df, classes=classes, files=F.count("*")
            )
        out.report(
            "class_index",
            create_local_df(
                spark, sorted(totals["classes"]), "class_index int, class_name string"
            ),
        )

        # Filtering on one struct field avoids reading the pixels and lets Parquet skip row groups with no rejects.
        is_image = F.isnotnull("image.height")
        out.quarantine(decoded_df.filter(~is_image).select("file"))
        num_partitions = 1 + totals["files"] // KEYS_PER_TASK
        split_df = hold_out_validation(
            decoded_df.filter(is_image), "file", seed=seed, partitions=num_partitions
        )
        out.report("split_sizes", row_counts(split_df, "split"))

        row_seed = augment.training_seed("file", seed)
        dataset_df = split_df.select(
            "name",
            split_df["split"].alias("new_split"),
            "class_index",
            *(
                augment.sample_affine_params(row_seed, side)
                if recipe == "affine"
                else []
            ),
            face_tensor(
                augment_image(
                    images.to_grayscale_square(split_df["image"], side), row_seed
                )
            ).alias("tensor"),
        )
        return out.table("dataset", dataset_df, ["new_split"])
