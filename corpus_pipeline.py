"""Pipeline that cleans, deduplicates, rebalances and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages except the last
preserve the input columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.byte_bpe import encode_documents
from tallyloom.llm.frames import store
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.mixing import mix_sources, word_count
from tallyloom.llm.plans import BYTE_RANKS, read, resolve_tokenizer_path
from tallyloom.llm.substrings import remove_repeated_spans
from tallyloom.llm.toxicity import drop_toxic, fit_toxicity
from tallyloom.runtime.storage import release

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8
SUBSTRING_WINDOW_WORDS = 35


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table. Keep all if there are no labels."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the smallest ID in each group.

    Rows with no words or no ID are retained.
    """
    return drop_near_duplicates(docs, SHINGLE_SIZE, SIMILARITY_THRESHOLD)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans, update ``n_chars`` for modified documents, and drop those that lose every word."""
    deduped_df = remove_repeated_spans(
        _select_with_row_struct(docs, "doc_id", "text"), SUBSTRING_WINDOW_WORDS
    )
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    filtered_df = deduped_df.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by at most 2x. Documents with no words are dropped."""
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "source"), tokens=word_count("row.text")
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE token IDs and flag whether they decode back to the original."""
    input_df = docs.select("doc_id", "lang", "source", "text")
    encoded_df = encode_documents(
        input_df, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    )
    round_trips = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "round_trips"
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


PIPELINE_STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and nest the full row in ``row``, so columns an operator adds cannot overwrite it."""
    return docs.select(*required_cols, F.struct("*").alias("row"))
