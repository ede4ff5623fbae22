"""Schema inference over an entire JSON dataset.

Spark's built-in inference merges all records into one in-memory schema, omits empty objects and rejects
names that differ only in case. This module replaces values with placeholders, traverses only the distinct
record shapes, and keeps the field paths in a DataFrame, where they are merged by aggregation.
"""

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.storage import materialize_with_totals

JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    str: "string",
    int: "integer",
    float: "double",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Matches an object key, a string value, or a number, capturing its decimal point or exponent marker.
KEY_OR_VALUE_PATTERN = (
    rf'("{_STRING_CONTENT}")\s*+(:)|("){_STRING_CONTENT}"|-?\d++([.eE]?)[\d.eE+-]*+'
)
# This control character cannot appear in valid JSON. The character before it identifies the type of match.
END_MARKER = "\x01"
PLACEHOLDERS = {":": ":", '"': '""', ".": "0.0", "e": "0.0", "E": "0.0", "": "0"}


def json_shape(json_col: Column | str) -> Column:
    """Normalize valid JSON text by replacing string values with empty strings and numbers with 0 or 0.0."""
    shape = F.regexp_replace(json_col, KEY_OR_VALUE_PATTERN, f"$1$2$3$4{END_MARKER}")
    for match_type, placeholder in PLACEHOLDERS.items():
        shape = F.replace(shape, F.lit(match_type + END_MARKER), F.lit(placeholder))
    return shape


def json_schema_report(df: DataFrame) -> DataFrame:
    """Return ``field, type, nullable`` for every field path in the ``shape`` column produced by :func:`json_shape`.

    Paths look like ``links[].url``. Integers mixed with other numbers widen to 'double'. Any other type conflict
    falls back to 'string' and its nested paths are omitted; a path with only nulls is also 'string'.
    """
    field_types = (
        df.select("shape")
        .dropna()
        .distinct()
        .mapInArrow(_extract_field_types, "steps array<string>, kind string")
    )
    has_container_conflict = F.expr(
        "size(kinds) > 1 AND arrays_overlap(kinds, array('struct', 'array'))"
    )
    paths, totals = materialize_with_totals(
        field_types.groupBy("steps")
        .agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
        .selectExpr(
            "steps",
            "IF(kinds = array('double', 'integer'), array('double'), kinds) AS kinds",
        ),
        hiding=F.count_if(has_container_conflict),
    )
    if totals["hiding"]:
        prefixes = F.expr(
            "transform(slice(steps, 2, size(steps)), (step, i) -> slice(steps, 1, i + 1))"
        )
        conflicts = paths.filter(has_container_conflict).selectExpr("steps AS prefix")
        descendants = lookup_join(
            paths.withColumn("prefix", F.explode(prefixes)),
            conflicts,
            "prefix",
            "left_semi",
        )
        paths = paths.join(descendants, "steps", "left_anti")
    return paths.selectExpr(
        "substring(array_join(steps, ''), 2) AS field",
        "IF(size(kinds) = 1, get(kinds, 0), 'string') AS type",
        "true AS nullable",
    )


def _extract_field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct (path, type) pairs in each batch. A path is a list of segments: ``.name`` or ``[]``."""
    for batch in batches:
        field_types = set()
        for line in batch[0].to_pylist():
            stack = [((), json.loads(line))]
            while stack:
                path, container = stack.pop()
                for name, value in _iter_members(container):
                    field_types.add(((*path, name), JSON_TYPE_NAMES.get(type(value))))
                    if isinstance(value, (dict, list)):
                        stack.append(((*path, name), value))
        paths = pa.array(
            [[_format_path_segment(name) for name in path] for path, _ in field_types],
            pa.list_(pa.string()),
        )
        yield pa.record_batch(
            {
                "steps": paths,
                "kind": pa.array(
                    [type_name for _, type_name in field_types], pa.string()
                ),
            }
        )


def _iter_members(container: dict | list) -> Iterable[tuple[str | None, object]]:
    """Return (name, value) pairs. Array elements are unnamed; an empty array yields a null so its path is reported."""
    return (
        container.items()
        if isinstance(container, dict)
        else ((None, value) for value in container or [None])
    )


def _format_path_segment(name: str | None) -> str:
    if name is None:
        return "[]"
    name = name.encode(errors="replace").decode()
    return f".`{name}`" if any(char in name for char in ".[]") else f".{name}"
