"""Corpus operators configured with production parameters, each run over a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import ppm, quality
from tallyloom.llm.byte_bpe import encode_documents
from tallyloom.llm.frames import store, text_or_empty
from tallyloom.llm.jaccard import jaccard_join
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.neighbours import build_index, search
from tallyloom.llm.substrings import remove_repeated_spans
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tallyloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    encoded = encode_documents(
        read(spark, data_dir, "documents"), ranks_path, packed=True, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and apply rules calibrated to reject at most 2% of good documents per language."""
    metrics = store(
        quality.compute_quality_metrics(read(spark, data_dir, "documents")).drop("text")
    )
    evaluated = quality.apply_rules(
        metrics, quality.calibrate_thresholds(metrics, read(spark, data_dir, "labels"))
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select("doc_id", *base_cols, "kept", "broken_rules")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read order of a corpus-sized mixture with near-uniform source weights and at most two epochs."""
    mixture = mix_sources(read(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", "source", "n_tokens", "epoch", "source_weight", "position"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of five folds from training."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    scored = score_toxicity(
        docs, fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking pairs with 4-word shingle Jaccard >= 0.85."""
    return jaccard_join(read(spark, data_dir, "documents"), width=4, threshold=0.85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a word unigram baseline."""
    docs = read(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    baseline, train_tokens = ppm.fit_unigrams(docs, ~held_out)
    scores = ppm.score_documents(
        docs,
        [baseline, ppm.fit_ppm(docs, ~held_out)],
        ["doc_id", held_out.alias("held_out")],
    )
    train_tokens_col = F.lit(train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match, if any, and the licence notices it contains."""
    return scan_licenses(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word spans and return a digest of the remaining words."""
    cleaned = remove_repeated_spans(read(spark, data_dir, "documents"), window=35)
    single_spaced = F.trim(
        F.regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
