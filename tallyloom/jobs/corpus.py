"""Word count and co-occurrence jobs for text files. Neither job overwrites existing output."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.words import word_cooccurrence, word_count
from tallyloom.runtime.paths import check_paths
from tallyloom.sources.text import read_counts, read_lines, write_counts


def count_words(spark: SparkSession, text: str, output: str) -> DataFrame:
    """Count every space-separated word in a set of text files.

    Writes one ``count<TAB>word`` line per word.
    """
    check_paths(spark, [text], output)
    write_counts(word_count(read_lines(spark, text), "line"), ["word"], output)
    return read_counts(spark, output, ["word"])


def count_word_pairs(
    spark: SparkSession, text: str, output: str | None = None
) -> DataFrame:
    """Count how often each pair of lowercased words co-occurs on a line in a set of text files.

    If an output directory is given, writes one ``count<TAB>word1<TAB>word2`` line per pair.
    """
    check_paths(spark, [text], output)
    pair_counts_df = word_cooccurrence(read_lines(spark, text), "line")
    if output is None:
        return pair_counts_df
    write_counts(pair_counts_df, ["word1", "word2"], output)
    return read_counts(spark, output, ["word1", "word2"])
