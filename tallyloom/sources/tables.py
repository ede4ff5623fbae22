"""Schemas and readers for the Parquet input tables. Explicit schemas avoid a schema inference pass."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_pairs": "u bigint, v bigint, seen_at timestamp",
    "edge_lines": "line_id bigint, line string",
    "text_lines": "line_id bigint, line string",
    "json_lines": "line_id bigint, line string",
    "documents": "doc_id bigint, text string, lang string",
    "film_reviews": "review_id bigint, split string, label int, text string",
    "tagged_sentences": "sentence_id bigint, split string, tokens array<string>, tags array<string>",
    "face_rows": "row_id bigint, emotion int, pixels string, usage string",
    "sign_images": "image_id bigint, split string, label int, height int, width int, rgb binary",
    "model_outputs": (
        "example_id bigint, model string, attack string, epsilon double, target int, label int, "
        "scores array<double>, heatmap array<double>, scored_at timestamp"
    ),
    "batch_log": (
        "run string, epoch int, split string, batch int, loss double, correct bigint, total bigint, "
        "logged_at timestamp"
    ),
    "tagger_outputs": "sentence_id bigint, model string, pred_ids array<int>",
    "word_pieces": "piece_id bigint, piece string, is_stop boolean, vector array<double>",
    # The depth column is optional if the table holds only linear models.
    "head_weights": "model string, depth int, class_no int, class_name string, weights array<double>, bias double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
