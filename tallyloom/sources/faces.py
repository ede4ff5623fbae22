"""Readers and decoders for emotion-labelled 48x48 grayscale faces, supplied as CSV rows with pixel strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import images
from tallyloom.functions.labels import label_code, label_name, assign_split
from tallyloom.functions.reuse import evaluate_once
from tallyloom.operators.ranking import with_position
from tallyloom.runtime import paths
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.settings import set_default_arrow_batch_size
from tallyloom.sources.image_folders import is_class_tree, read_class_folders
from tallyloom.sources.tables import read_with_schema

# The class names for the emotion codes 0 to 6.
EMOTIONS = ("Angry", "Disgust", "Fear", "Happy", "Sad", "Surprise", "Neutral")
IMAGE_SIZE = 48
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE

# RFC 4180 quoting, with a null marker to distinguish nulls from empty strings. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_faces(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read decoded faces from ``.csv`` files, an image directory tree, ingested images or a ``face_rows`` table.

    See :func:`read_face_csv` for ``multi_line``.
    """
    if path.endswith(".csv") or paths.count_matching(spark, f"{path}/*.csv"):
        return decode_faces(read_face_csv(spark, path, multi_line))
    if is_class_tree(spark, path):
        return read_face_tree(spark, path)
    if not paths.count_matching(spark, f"{path}/split=*/class_name=*"):
        return decode_faces(read_with_schema(spark, path, "face_rows"))
    return spark.read.parquet(path).select(
        "row_id",
        "split",
        label_code(F.col("class_name"), EMOTIONS).alias("emotion"),
        "class_name",
        F.lit(NUM_PIXELS).alias("n_values"),
        images.from_tensor("pixels", IMAGE_SIZE, IMAGE_SIZE)["data"].alias("grey"),
        F.lit(None).cast("string").alias("reason"),
    )


def read_face_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<split>/<emotion>/<name>`` images of any size as decoded faces. ``row_id`` is a hash of that path."""
    resized_image = images.to_grayscale_square(F.col("image"), IMAGE_SIZE)
    emotion = label_code(F.initcap("class_name"), EMOTIONS)
    return read_class_folders(spark, root).select(
        F.xxhash64("file").alias("row_id"),
        assign_split(F.col("split"), "train").alias("split"),
        emotion.alias("emotion"),
        label_name(emotion, EMOTIONS).alias("class_name"),
        F.expr("image.height * image.width AS n_values"),
        images.map_images(lambda image: image.round().astype("uint8"), resized_image)[
            "data"
        ].alias("grey"),
        F.when(F.isnull("image"), "no_pixels")
        .when(emotion.isNull(), "bad_emotion")
        .alias("reason"),
    )


def read_face_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read ``row_id, emotion, pixels, usage`` from CSV files by header name, ignoring case and column order.

    If there is no ``row_id`` column, rows are numbered from 0 in file order. ``multi_line`` allows line
    breaks in quoted fields, but makes files non-splittable, so each is read by a single task.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=multi_line)
    if "row_id" not in map(str.lower, df.columns):
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        df = with_position(df.withColumn("_place", sort_key), ["_place"], name="row_id")
    return df.selectExpr(
        "try_cast(row_id AS BIGINT) AS row_id",
        "try_cast(emotion AS INT) AS emotion",
        "pixels AS pixels",
        "usage AS usage",
    )


def write_face_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV that round-trips through :func:`read_face_csv` with ``multi_line`` enabled."""
    df.write.options(**CSV_OPTIONS).csv(path, quoteAll=True)


def decode_faces(raw_df: DataFrame) -> DataFrame:
    """Parse and validate raw rows into ``row_id, split, emotion, class_name, n_values, grey, reason``.

    ``grey`` holds the image bytes if the pixels are valid. ``reason`` is null for a valid row, and
    otherwise the first match among 'no_pixels', 'wrong_length', 'bad_value' and 'bad_emotion'.
    Pixel strings are long, so this calls :func:`set_default_arrow_batch_size` on the session.
    """
    set_default_arrow_batch_size(raw_df.sparkSession)
    reason_expr = f"""
        CASE WHEN parsed.n_values IS NULL THEN 'no_pixels'
             WHEN parsed.n_values != {NUM_PIXELS} THEN 'wrong_length'
             WHEN parsed.data IS NULL THEN 'bad_value'
             WHEN class_name IS NULL THEN 'bad_emotion' END AS reason"""
    grayscale_expr = f"IF(parsed.n_values = {NUM_PIXELS}, parsed.data, NULL) AS grey"
    return (
        repartition_small_scan(raw_df)
        .select(
            "row_id",
            assign_split(F.col("usage")).alias("split"),
            "emotion",
            label_name("emotion", EMOTIONS).alias("class_name"),
            evaluate_once(images.parse_pixels("pixels")).alias("parsed"),
        )
        .selectExpr(
            "row_id",
            "split",
            "emotion",
            "class_name",
            "parsed.n_values",
            grayscale_expr,
            reason_expr,
        )
    )


def filter_valid_faces(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded rows that have a valid image and label."""
    return decoded_df.filter("reason IS NULL").drop("n_values", "reason")


def filter_rejected_faces(decoded_df: DataFrame) -> DataFrame:
    """Return ``row_id, reason, n_values`` for the rows that failed validation."""
    return decoded_df.filter("reason IS NOT NULL").select(
        "row_id", "reason", "n_values"
    )


def face_image() -> Column:
    """Build an image column from the ``grey`` bytes of a decoded row."""
    return images.from_bytes(F.col("grey"), IMAGE_SIZE, IMAGE_SIZE, 1)


def face_tensor(image: Column) -> Column:
    """Convert a face image to a model input tensor, scaled to [-1, 1] and replicated across three channels."""
    return images.to_tensor(images.to_grayscale(images.normalize(image), channels=3))
