"""Dataset and sentiment model plans for ``film_reviews``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.labels import binarize_label
from tallyloom.jobs.reviews import (
    prepare_reviews,
    tokenize_reviews,
    score_reviews,
    train_sentiment,
    build_training_vocabulary,
)
from tallyloom.operators.datasets import (
    assign_batches,
    first_k_per_class,
    summarize_labels,
)
from tallyloom.plans.files import run_on_tables
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.splits import read_splits, write_splits
from tallyloom.sources.tables import read_table, table_path


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_reviews")


def review_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as a training dataset with padded token ids, binary labels and 70/15/15 splits."""
    return run_on_tables(
        prepare_reviews, spark, data_dir, "film_reviews", "word_pieces"
    )


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the new 'train' split and return each review's split, binary label and prediction."""
    return run_on_tables(
        train_sentiment, spark, data_dir, "film_reviews", "word_pieces"
    )


def review_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sentiment model, then score all reviews, including unlabelled ones."""
    reviews_path = table_path(data_dir, "film_reviews")
    model_dir = new_scratch_path(spark, "sentiment")
    train_sentiment(
        spark,
        reviews_path,
        table_path(data_dir, "word_pieces"),
        model_dir,
        keep_splits=True,
    )
    return score_reviews(
        spark, reviews_path, model_dir, new_scratch_path(spark, "scored_reviews")
    )


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of cleaned tokens from the training reviews, indexed by descending frequency."""
    tokens = tokenize_reviews(read_table(spark, data_dir, "word_pieces"))
    return build_training_vocabulary(_read_reviews(spark, data_dir), tokens)


def review_shuffled_batches(
    spark: SparkSession, data_dir: str, size: int = 128
) -> DataFrame:
    """Assign each review a batch and slot after a deterministic shuffle within its split."""
    keys_df = _read_reviews(spark, data_dir).select("review_id", "split")
    return assign_batches(keys_df, "review_id", size, ["split"], DEFAULT_SEED)


def split_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split to its own directory, load them as one table, and report row counts and label sets."""
    split_dirs = write_splits(
        _read_reviews(spark, data_dir), new_scratch_path(spark, "review_splits")
    )
    reviews_df = read_splits(
        spark, split_dirs, "review_id bigint, label int, text string"
    )
    binary_labels = F.sort_array(
        F.array_distinct(F.transform("labels", lambda label: binarize_label(label)))
    )
    return summarize_labels(reviews_df).withColumn("binary_labels", binary_labels)


def dataset_preview(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Return the first ``rows`` reviews of each split."""
    preview_df = first_k_per_class(
        _read_reviews(spark, data_dir), ["split"], "review_id", rows
    )
    return preview_df.select("split", "pos", "review_id", "label", "text")
