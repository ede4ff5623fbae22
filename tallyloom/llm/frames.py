"""DataFrame helpers for reading input columns, adding result columns and materializing intermediate tables."""

import gc
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.names import unique_column_name
from tallyloom.functions.reuse import evaluate_once
from tallyloom.llm.texts import BATCH_BYTES, batch_slices
from tallyloom.operators.joins import Sized
from tallyloom.runtime.settings import overridden
from tallyloom.runtime.storage import materialize, materialize_with_totals

# A materialized table no longer needs its shuffle files, but Spark would keep them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also compute the aggregate ``metrics`` in the same pass."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_with_totals(df, **metrics)


def materialize_with_size(df: DataFrame) -> Sized:
    """Like :func:`store`, but also measure the size a lookup join uses to choose broadcasting or hot-key salting."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return Sized.measure(df)


def text_or_empty(text: Column | str) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and expand its fields into columns, overwriting any with the same name."""
    temp_col = unique_column_name("fields", df)
    with_struct = df.withColumn(temp_col, evaluate_once(struct))
    return with_struct.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def map_texts(
    transform_fn: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``transform_fn`` to the ``text`` column in size-limited batches to bound memory usage."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(texts):
                yield transform_fn(texts[row_slice])
        release_memory()

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def map_batches(
    df: DataFrame,
    transform_fn: Callable[[pa.RecordBatch], list],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Split rows into batches by the size of their ``text`` column and map each batch to any number of rows."""
    build_table = make_table_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"], batch_bytes):
                yield from build_table(transform_fn(batch[row_slice])).to_batches()
        release_memory()

    return df.mapInArrow(apply, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise hold it through later stages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_table_builder(schema: str) -> Callable[[list], pa.Table]:
    """Return an executor-side function that builds a table with a Spark schema from lists or NumPy/Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_arrays(columns, schema=arrow_schema)


def sql_type(df: DataFrame, column: str) -> str:
    """Return the data type of ``column`` as a DDL string."""
    return df.select(column).schema[0].dataType.simpleString()
