"""Helpers shared by the tests."""

import math
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tallyloom.runtime.settings import BROADCAST_BYTES, ROWS_PER_KEY
from tallyloom.sources.tables import SCHEMAS, table_path

# Force small inputs through the large-scale code paths: disable broadcasts and split every key.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_KEY: "9",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Number of leading array elements used in the sort key. Rows are still compared in full.
SORT_KEY_PREFIX_LENGTH = 16

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def create_arrow_table(table_name, rows):
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(field_name, ARROW_TYPES[dtype]) for field_name, dtype in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), table_path(data_dir, table_name)
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_by_key(df, num_key_columns=1):
    rows = df.toArrow().to_pylist()
    rows_by_key = {itemgetter(*df.columns[:num_key_columns])(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def evaluate(spark, column):
    return spark.range(0, 1, 1, 1).select(column).first()[0]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch):
    """Patch DataFrameWriter and return a list that records the physical plan of each subsequent write."""
    plans = []

    def wrap_write_method(write_method):
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            write_method(writer, *args, **kwargs)

        return record_and_write

    for method_name in ("parquet", "csv", "json", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            wrap_write_method(getattr(DataFrameWriter, method_name)),
        )
    return plans


def run_plans_concurrently(request, run_plan):
    """Run the plans for a test class's selected tests concurrently, since each is mostly idle on small tables."""
    plans = dict.fromkeys(
        item.callspec.params["plan"]
        for item in request.session.items
        if item.cls is request.cls
    )
    with ThreadPoolExecutor(4) as pool:
        return {plan: pool.submit(run_plan, plan) for plan in plans}


def read_output_lines(output_dir):
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and float rounding error."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    dtypes = [_normalize_type(field.type) for field in expected.schema]
    sort_keys = [
        (name, "ascending")
        for name, dtype in zip(expected.column_names, dtypes)
        if not dtype.startswith("list")
    ]
    if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row, dtypes)
        ), f"{actual_row!s:.500} != {expected_row!s:.500}"


def _normalize_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"list of {arrow_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table):
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 2, [_sort_key(item) for item in value[:SORT_KEY_PREFIX_LENGTH]]
    return (0, 0) if value is None else (1, 0) if value != value else (2, value)


def _close(got, wanted, kind):
    if got is None or wanted is None or not kind.endswith(("double", "float")):
        return got == wanted
    if kind == "double":
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return len(got) == len(wanted) and np.allclose(
        got, wanted, 1e-9, 1e-12 if kind.endswith("double") else 1e-6
    )
