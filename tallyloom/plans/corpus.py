"""Word count, co-occurrence and tagging plans for ``text_lines`` and ``documents``; JSON plans for ``json_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.text import (
    remove_stopwords,
    tokenize_on_spaces,
    tokenize_words_and_punctuation,
    tokenize_words,
)
from tallyloom.jobs.corpus import count_word_pairs, count_words
from tallyloom.jobs.json_records import describe_json, export_json_field, load_json
from tallyloom.operators.ranking import most_common
from tallyloom.operators.tagging import Tagger, most_frequent_tagger, tag_corpus
from tallyloom.operators.words import (
    frequent_pairs,
    explode_word_pairs,
    top_partners,
    word_cooccurrence,
    word_count,
)
from tallyloom.plans.files import export_text_files, run_on_lines
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.storage import new_scratch_path
from tallyloom.sources.stopwords import load_stopwords
from tallyloom.sources.tables import read_table

POST_SCHEMA = "id bigint, score double, text string, user struct<name: string>, tags array<string>"


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on a set of text files and read back its text output."""
    return run_on_lines(count_words, spark, data_dir, "text_lines")


def word_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line-level word co-occurrences in a set of text files."""
    return count_word_pairs(spark, export_text_files(spark, data_dir, "text_lines"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line with all three tokenizers, and add a column with stop words and punctuation removed."""
    stopwords = load_stopwords(read_table(spark, data_dir, "word_pieces"))
    return (
        repartition_small_scan(_read_text_lines(spark, data_dir))
        .select(
            "line_id",
            tokenize_on_spaces("line").alias("space_tokens"),
            tokenize_words("line").alias("word_tokens"),
            tokenize_words_and_punctuation("line").alias("all_tokens"),
        )
        .withColumn("clean_tokens", remove_stopwords("all_tokens", stopwords))
    )


def line_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pair of word positions in each line, with its ``line_id``."""
    return explode_word_pairs(_read_text_lines(spark, data_dir), "line", ["line_id"])


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words in the documents for each language."""
    documents_df = repartition_small_scan(
        read_table(spark, data_dir, "documents").fillna({"lang": "unknown"})
    )
    counts_df = word_count(documents_df, "text", ["lang"])
    return most_common(counts_df, "word", k, ["lang"]).select(
        "lang", "rank", "word", "n"
    )


def top_word_partners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` words that co-occur on a line with each word."""
    return top_partners(
        word_cooccurrence(_read_text_lines(spark, data_dir), "line", compact=True), k
    )


def frequent_pairs_approx(
    spark: SparkSession, data_dir: str, share: float = 0.0005
) -> DataFrame:
    """Return word pairs that account for at least ``share`` of all pairs, pruning rare ones before counting."""
    return frequent_pairs(
        _read_text_lines(spark, data_dir), "line", share
    ).withColumnRenamed("n", "est_n")


def corpus_tagging(
    spark: SparkSession, data_dir: str, tagger: Tagger | None = None
) -> DataFrame:
    """Tag every line, by default with each token's most frequent tag in the training sentences."""
    train_df = read_table(spark, data_dir, "tagged_sentences").filter("split = 'train'")
    return tag_corpus(
        repartition_small_scan(_read_text_lines(spark, data_dir)),
        "line_id",
        "line",
        tagger or most_frequent_tagger(train_df),
    )


def json_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each record's ``text`` field from JSON Lines files of unknown schema and return the output."""
    return run_on_lines(export_json_field, spark, data_dir, "json_lines")


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of all records in a set of JSON Lines files."""
    return describe_json(spark, export_text_files(spark, data_dir, "json_lines"))


def json_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines records that conform to ``POST_SCHEMA`` into a typed DataFrame."""
    input_path = export_text_files(spark, data_dir, "json_lines")
    posts_df = load_json(
        spark, input_path, new_scratch_path(spark, "posts"), POST_SCHEMA
    )
    return posts_df.selectExpr("id", "score", "text", "user.name AS user_name", "tags")
