"""Read and write image datasets laid out as ``root/<split>/<class name>/<file>``, with one file per example."""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import images
from tallyloom.functions.labels import label_code
from tallyloom.functions.reuse import evaluate_once
from tallyloom.runtime import paths
from tallyloom.runtime.settings import overridden
from tallyloom.runtime.small import collect_bounded

MAX_CLASSES = 100_000
# Target input size per decoding task. Each file counts as its size plus FILE_OPEN_COST_BYTES.
TASK_BYTES = 128 * 2**20
FILE_OPEN_COST_BYTES = 32 * 2**10
# Spark's default open cost of 4 MB per file would repeat the scan setup for every few images.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES)}
# The image source builds a row converter per file. Codegen for that single row costs far more than decoding it.
NO_CODEGEN_CONF = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour types by number of channels.
PNG_COLOUR_TYPES = {1: 0, 3: 2}


def write_class_folders(df: DataFrame, image: Column, name_col: str, root: str) -> int:
    """Write each row's uint8 image to ``root/<split>/<class_name>/<name_col>.png`` and return the file count.

    Executors write through Arrow, so ``root`` must be mounted or on HDFS, S3, GCS or Azure.
    Each file is written to a temporary path and renamed when complete. A retried task overwrites the same files,
    so the write is idempotent.
    """
    uri = re.sub("^s3a:", "s3:", paths.as_uri(df.sparkSession, root))
    FileSystem.create_dir(*FileSystem.from_uri(uri))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            folders = [
                f"{base_path}/{folder}" for folder in batch["folder"].to_pylist()
            ]
            for folder in set(folders):
                file_system.create_dir(folder)
            image_arrays = images.unpack_images(batch["image"])
            for folder, stem, pixels in zip(
                folders, batch["stem"].to_pylist(), image_arrays, strict=True
            ):
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(_encode_minimal_png(pixels))
                file_system.move(temp_path, f"{folder}/{stem}.png")
            yield pa.record_batch({"files": [len(batch)]})

    folder = F.concat_ws("/", "split", "class_name")
    files = df.select(
        folder.alias("folder"), F.col(name_col).alias("stem"), image.alias("image")
    )
    return (
        files.mapInArrow(write_partition, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


def is_class_tree(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``train``, ``valid`` or ``test`` folder."""
    return paths.count_matching(spark, f"{path}/{{train,valid,test}}") > 0


def read_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` once and decode them into ``file, name, split, class_name, class_index, image``.

    ``file`` is the relative path and ``name`` is the file name without its extension. ``class_index`` is a zero-based
    index over the classes with a file in any split, sorted by code point. Spark decodes the common formats; ``image``
    is greyscale or RGB, or null if the file is not an image. Materialize the result inside
    :func:`image_decoding_settings`.
    """
    raw_df = spark.read.format("image").option("recursiveFileLookup", "true").load(root)
    path_parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    file_name, class_name, split = (
        F.element_at(path_parts, -offset) for offset in (1, 2, 3)
    )
    path_expr = "_metadata.file_path AS path"
    parallelism = spark.sparkContext.defaultParallelism

    # Coalesce to avoid a task for every few small files. Paths and sizes come from metadata, so no file is opened.
    by_class = (
        raw_df.selectExpr(path_expr, "_metadata.file_size")
        .coalesce(parallelism)
        .groupBy(class_name.alias("name"))
    )
    with overridden(spark, SMALL_FILES_CONF):
        class_costs = collect_bounded(
            by_class.agg(F.expr(f"sum(file_size + {FILE_OPEN_COST_BYTES}) AS cost")),
            MAX_CLASSES,
            "classes",
        )
    files = raw_df.selectExpr(path_expr, "image.*").coalesce(
        max(parallelism, sum(class_costs["cost"].to_pylist()) // TASK_BYTES)
    )

    # Spark decodes colour images in BGR or BGRA channel order.
    decoded = images.from_bytes(*map(F.col, ["data", "height", "width", "nChannels"]))
    return files.select(
        F.concat_ws("/", split, class_name, file_name).alias("file"),
        F.regexp_replace(file_name, r"\.[^.]*\z", "").alias("name"),
        split.alias("split"),
        class_name.alias("class_name"),
        label_code(class_name, sorted(class_costs["name"].to_pylist())).alias(
            "class_index"
        ),
        evaluate_once(
            images.map_images(lambda pixels: pixels[:, :, 2::-1], decoded)
        ).alias("image"),
    )


def image_decoding_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces Spark's per-file overhead when decoding images.

    Spark reads these settings at execution time, so wrap the action that materializes the images.
    Codegen is disabled for the whole session inside the block, so run unrelated work outside it.
    """
    return overridden(spark, SMALL_FILES_CONF | NO_CODEGEN_CONF)


def _encode_minimal_png(pixels: np.ndarray) -> bytes:
    """Encode an image as a PNG with a single IDAT chunk and no row filters."""
    if pixels.dtype != np.uint8:
        raise ValueError("only images of unsigned bytes can be written as PNG")
    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, PNG_COLOUR_TYPES[channels], 0, 0, 0
    )
    unfiltered_rows = np.insert(pixels.reshape(height, -1), 0, 0, axis=1)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + zlib.compress(unfiltered_rows.tobytes()),
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return PNG_SIGNATURE + b"".join(framed)
