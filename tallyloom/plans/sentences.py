"""Indexing, dataset and tagger plans for ``tagged_sentences``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.text import format_tagged
from tallyloom.jobs import tagging
from tallyloom.models.store import load_network
from tallyloom.operators.datasets import assign_batches
from tallyloom.operators.metrics import classification_report
from tallyloom.operators.subwords import WordPieces, explode_subwords
from tallyloom.operators.tagging import tag_pieces
from tallyloom.operators.vocabulary import index_labels
from tallyloom.plans.files import run_on_tables
from tallyloom.runtime.parallel import run_concurrently
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.tables import read_table, table_path

LOG_TABLES = ("tagger_outputs", "tagged_sentences", "word_pieces", "head_weights")


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_sentences")


def tagging_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentences as a word-level training dataset of fixed-length id and label sequences."""
    return run_on_tables(
        tagging.prepare_word_tagging, spark, data_dir, "tagged_sentences"
    )


def subword_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentences as a subword training dataset with attention masks and aligned labels."""
    dataset_df = run_on_tables(
        tagging.prepare_subword_tagging,
        spark,
        data_dir,
        "tagged_sentences",
        "word_pieces",
    )
    return dataset_df.drop("word_ids")


def word_tagger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger from scratch and return the test words with their true and predicted tags."""
    return run_on_tables(tagging.train_word_tagger, spark, data_dir, "tagged_sentences")


def word_tagger_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a word tagger, then tag the tokens of every raw text line."""
    model_dir = new_scratch_path(spark, "word_tagger")
    tagging.train_word_tagger(
        spark, table_path(data_dir, "tagged_sentences"), model_dir
    )
    return tagging.tag_lines(
        spark,
        table_path(data_dir, "text_lines"),
        model_dir,
        new_scratch_path(spark, "tagged_lines"),
    )


def subword_tagger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear head on frozen embeddings and return the test subwords with their true and predicted tags."""
    return run_on_tables(
        tagging.train_subword_tagger, spark, data_dir, "tagged_sentences", "word_pieces"
    )


def decoded_tag_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode external taggers' logged word or subword predictions into tags, with the word and its true tag."""
    return tagging.decode_tagger_logs(
        spark, *(table_path(data_dir, table) for table in LOG_TABLES)
    ).drop("split")


def logged_tagger_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external tagger's accuracy and macro precision and recall per split from its logged id arrays."""
    return run_on_tables(tagging.evaluate_tagger_logs, spark, data_dir, *LOG_TABLES)


def tagged_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sentence as ``word/TAG`` text."""
    tagged_text = format_tagged("tokens", "tags").alias("tagged")
    return _read_sentences(spark, data_dir).select("sentence_id", "split", tagged_text)


def sentence_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training vocabulary, indexed by descending frequency with ties broken by first occurrence."""
    return tagging.build_word_index(_read_sentences(spark, data_dir))


def tag_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training tags in all three orderings in use, so ids can be mapped between them."""
    return tagging.build_tag_indexes(_read_sentences(spark, data_dir))


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per split and tag, ranked by descending frequency."""
    tag_index_df = index_labels(
        _read_sentences(spark, data_dir), "tags", "sentence_id", "split"
    )
    return tag_index_df.selectExpr(
        "split", "label AS tag", "n", "by_frequency + 1 AS rank"
    )


def sentence_ordered_batches(
    spark: SparkSession, data_dir: str, size: int = 16
) -> DataFrame:
    """Assign the non-empty validation and test sentences to batches in source order."""
    held_out_df = _read_sentences(spark, data_dir).filter(
        "split IN ('valid', 'test') AND size(tags) > 0"
    )
    return assign_batches(
        held_out_df.select("sentence_id", "split"), "sentence_id", size, ["split"]
    )


def subword_tag_predictions(
    spark: SparkSession, data_dir: str, length: int = 64
) -> DataFrame:
    """Return the saved subword tagger's prediction for each test subword, with its word and true tag."""
    vocabulary_df = read_table(spark, data_dir, "word_pieces")
    word_pieces, model = run_concurrently(
        spark,
        lambda: WordPieces.load(vocabulary_df),
        lambda: load_network(spark, table_path(data_dir, "head_weights"), "tagger"),
    )
    subwords_df = explode_subwords(
        _read_sentences(spark, data_dir).filter("split = 'test'"), word_pieces, length
    )
    return tag_pieces(subwords_df, vocabulary_df, model).select(
        "sentence_id", "pos", "token", "true_tag", "pred_tag"
    )


def subword_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved subword tagger's precision, recall and F1 per tag."""
    predictions_df = subword_tag_predictions(spark, data_dir).selectExpr(
        "true_tag AS label", "pred_tag AS pred"
    )
    return classification_report(predictions_df, name="tag")
