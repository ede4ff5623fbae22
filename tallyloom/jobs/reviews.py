"""Jobs for preparing labeled film reviews, training a sentiment classifier and scoring new reviews."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED
from tallyloom.functions.labels import binarize_label
from tallyloom.functions.sequences import pad_sequence
from tallyloom.functions.text import remove_stopwords, tokenize_words_and_punctuation
from tallyloom.jobs.output import job_output
from tallyloom.jobs.training_results import write_model, write_test_reports
from tallyloom.models.network import Model, Network
from tallyloom.models.store import load_network
from tallyloom.models.training import train
from tallyloom.operators.datasets import summarize_labels, row_counts, split_exact
from tallyloom.operators.predictions import classify
from tallyloom.operators.vocabulary import build_vocabulary, encode_tokens, token_ids
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import materialize
from tallyloom.sources.stopwords import load_stopwords
from tallyloom.sources.tables import read_with_schema

# Training and validation fractions; the remainder goes to the test split.
SPLIT_FRACTIONS = {"train": 0.7, "valid": 0.15}
SENTIMENTS = ("negative", "positive")
VALID_REVIEW_FILTER = "label IS NOT NULL AND text IS NOT NULL"
PREPROCESSING_SCHEMA = "stopwords array<string>, length int, hash_width int"


class BagOfWordsFeaturizer(NamedTuple):
    """Converts text to hashed bag-of-words features. Its settings are saved with the sentiment model."""

    stopwords: Sequence[str]
    length: int
    hash_width: int

    def features(self) -> Column:
        """Return the distinct hash buckets of the first ``length`` tokens of ``text`` after stopword removal."""
        tokens = F.slice(
            remove_stopwords(tokenize_words_and_punctuation("text"), self.stopwords),
            1,
            self.length,
        )
        return F.array_distinct(
            F.transform(
                tokens, lambda token: F.pmod(F.hash(token), F.lit(self.hash_width))
            )
        )


def tokenize_reviews(word_pieces: DataFrame) -> Column:
    """Split ``text`` into lowercase tokens, removing punctuation and the vocabulary's stopwords."""
    return remove_stopwords(
        tokenize_words_and_punctuation("text"), load_stopwords(word_pieces)
    )


def build_training_vocabulary(reviews: DataFrame, tokens: Column) -> DataFrame:
    """Build a vocabulary from valid training reviews: ``<unk>`` at id 0, then all tokens by descending frequency."""
    return build_vocabulary(
        repartition_small_scan(
            reviews.filter(f"split = 'train' AND {VALID_REVIEW_FILTER}")
        ),
        tokens,
        ["<unk>"],
    )


def with_token_ids(
    reviews: DataFrame, tokens: Column, vocabulary: DataFrame, length: int
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, truncated or padded to ``length``. Unknown tokens and padding use id 0."""
    truncated_df = (
        repartition_small_scan(reviews)
        .withColumn("token_ids", F.slice(tokens, 1, length))
        .drop("text")
    )
    encoded_df = encode_tokens(
        truncated_df,
        "review_id",
        "token_ids",
        token_ids(vocabulary),
        "token_ids",
        unknown=0,
    )
    return encoded_df.withColumn("token_ids", pad_sequence("token_ids", length))


def prepare_reviews(
    spark: SparkSession,
    reviews: str,
    word_pieces: str,
    output: str,
    length: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Encode reviews as padded token ids with binary labels and assign new 70/15/15 splits.

    Unknown tokens and padding both use id 0. Writes ``dataset`` (partitioned by new split), ``vocabulary``,
    ``rejects``, ``source_splits`` and ``labels``.
    """
    with job_output(spark, output, reviews, word_pieces) as out:
        source_df = read_with_schema(spark, reviews, "film_reviews")
        valid_reviews_df = source_df.filter(VALID_REVIEW_FILTER)
        label = binarize_label(F.col("label"))
        split_future = out.start(
            split_exact, valid_reviews_df, "review_id", SPLIT_FRACTIONS, "test", seed
        )
        out.quarantine(source_df.filter(f"NOT ({VALID_REVIEW_FILTER})"))
        out.report("source_splits", summarize_labels(source_df))
        out.report(
            "labels",
            row_counts(
                valid_reviews_df, F.col("label").alias("before"), label.alias("after")
            ),
        )

        tokens = tokenize_reviews(read_with_schema(spark, word_pieces, "word_pieces"))
        vocabulary_df = out.table(
            "vocabulary", build_training_vocabulary(source_df, tokens)
        )
        encoded_df = with_token_ids(
            valid_reviews_df.drop("split"), tokens, vocabulary_df, length
        )
        dataset_df = encoded_df.select(
            "review_id",
            split_future.result().alias("new_split"),
            label.alias("label"),
            "token_ids",
        )
        return out.table("dataset", dataset_df, ["new_split"])


def train_sentiment(
    spark: SparkSession,
    reviews: str,
    word_pieces: str,
    output: str,
    epochs: int = 15,
    length: int = 256,
    hash_width: int = 2**17,
    keep_splits: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a bag-of-words sentiment classifier on 70% of the reviews and score all of them.

    With ``keep_splits``, trains on the existing 'train' split instead. Every word, regardless of frequency, is hashed
    into one of ``hash_width`` buckets; set it to a few times the vocabulary size. Writes ``predictions``, ``model``,
    ``preparation`` (the preprocessing settings), ``history``, and the test ``metrics`` and ``class_report``.
    """
    with job_output(spark, output, reviews, word_pieces) as out:
        valid_reviews_df = read_with_schema(spark, reviews, "film_reviews").filter(
            VALID_REVIEW_FILTER
        )
        split_future = (
            None
            if keep_splits
            else out.start(
                split_exact,
                valid_reviews_df,
                "review_id",
                SPLIT_FRACTIONS,
                "test",
                seed,
            )
        )
        featurizer = BagOfWordsFeaturizer(
            load_stopwords(read_with_schema(spark, word_pieces, "word_pieces")),
            length,
            hash_width,
        )
        out.start(
            out.table,
            "preparation",
            create_local_df(spark, [featurizer], PREPROCESSING_SCHEMA),
        )
        features_df = repartition_small_scan(valid_reviews_df).withColumns(
            {"label": binarize_label(F.col("label")), "features": featurizer.features()}
        )
        examples_df = materialize(features_df.drop("text"))
        if split_future:
            examples_df = examples_df.withColumn("split", split_future.result())

        history = train(
            examples_df, Network.untrained(hash_width, SENTIMENTS), epochs, penalty=1e-4
        )
        scored_df = classify(
            examples_df, "features", write_model(out, history, "sentiment")
        )
        predictions_df = out.table(
            "predictions",
            scored_df.selectExpr("review_id", "split AS new_split", "label", "pred"),
        )
        write_test_reports(out, predictions_df.filter("new_split = 'test'"))
        return predictions_df


def score_reviews(
    spark: SparkSession, reviews: str, trained: str, output: str
) -> DataFrame:
    """Score reviews with non-null text using the model that train-sentiment saved in the ``trained`` directory.

    Labels and splits are not required. Writes ``predictions``.
    """
    with job_output(
        spark, output, reviews, f"{trained}/model", f"{trained}/preparation"
    ) as out:
        featurizer = BagOfWordsFeaturizer(
            *spark.read.schema(PREPROCESSING_SCHEMA)
            .parquet(f"{trained}/preparation")
            .first()
        )
        reviews_df = repartition_small_scan(
            read_with_schema(spark, reviews, "film_reviews").filter("text IS NOT NULL")
        )
        scored_df = classify(
            reviews_df,
            featurizer.features(),
            load_network(spark, f"{trained}/model", "sentiment"),
        )
        return out.table(
            "predictions", scored_df.select("review_id", "split", "pred", "confidence")
        )


def score_token_ids(
    reviews: DataFrame,
    word_pieces: DataFrame,
    vocabulary: DataFrame,
    model: Model,
    length: int = 256,
) -> DataFrame:
    """Score raw reviews with a sequence model trained externally on the dataset from :func:`prepare_reviews`."""
    encoded_df = with_token_ids(
        reviews.filter("text IS NOT NULL"),
        tokenize_reviews(word_pieces),
        vocabulary,
        length,
    )
    return classify(encoded_df, "token_ids", model).select(
        "review_id", "split", "pred", "confidence"
    )
