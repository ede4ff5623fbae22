"""Strict JSON Lines reader: each record must be a line containing exactly one valid JSON object.

Spark's JSON reader is more permissive (it expands a top-level array into several rows and ignores trailing text),
so the files are read as text and each line is validated before parsing. The JVM parsers also reject very large or
deeply nested values and round long numbers. Only the affected lines are reparsed with a Python fallback.
"""

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tallyloom.functions.batches import apply_in_batches
from tallyloom.functions.reuse import evaluate_once
from tallyloom.operators.json_schema import json_shape
from tallyloom.runtime.storage import materialize, materialize_with_totals
from tallyloom.sources.text import read_lines

UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}
# Matches a number that may exceed the precision or exponent range of a double.
LONG_NUMBER_PATTERN = r"[:,\[]\s*+-?\d(?:[\d.]{15}|[\d.]*+[eE][+-]?\d{3})"
# Matches the start of a JSON string that may itself hold a serialized number, array or object.
QUOTED_VALUE_PATTERN = r'"(?:[\d\[{-]|\\")'


def is_json_object(line: Column) -> Column:
    """Return whether ``line`` is exactly one JSON object, within the limits of the JVM parser.

    The parser stops after the first value. To detect trailing content, the line is wrapped in an array with
    its own hash as a sentinel second element. Reading the sentinel back confirms the whole line was consumed.
    """
    sentinel = F.xxhash64(line)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )
    return line.rlike(r"\A\s*\{") & F.try_variant_get(
        parsed, "$[1]", "bigint"
    ).eqNullSafe(sentinel)


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None, shapes: bool = False
) -> DataFrame:
    """Scan the files once and materialize the ``record`` and ``shape`` of each non-blank line, as requested.

    With a DDL ``schema``, missing fields are null, extra fields are ignored, and non-string values in string fields
    are serialized as compact JSON. Rejected rows keep their raw ``line`` and have a ``reason``:
    'not_an_object', 'malformed', 'too_deep' (even for the Python parser) or 'misfit' (schema mismatch).
    """
    lines = read_lines(spark, path).filter(F.col("line").rlike(r"\S"))
    line = F.col("line")
    reason = F.when(line.rlike(r"\A\s*\{"), "malformed").otherwise("not_an_object")
    validated = lines.select(
        "line",
        line.alias("plain"),
        evaluate_once(F.when(~is_json_object(line), reason)).alias("reason"),
    )
    needs_fallback = F.col("reason").eqNullSafe("malformed") & F.btrim(
        line, F.lit(" \t")
    ).endswith("}")
    if schema:
        needs_fallback |= (
            F.isnull("reason")
            & line.rlike(LONG_NUMBER_PATTERN)
            & F.to_json("record").rlike(QUOTED_VALUE_PATTERN)
        )
    parsed = _parse(validated, schema, shapes).withColumn(
        "unusual", evaluate_once(needs_fallback)
    )
    materialized, totals = materialize_with_totals(
        parsed.withColumn(
            "line", F.when(F.isnotnull("reason") | F.col("unusual"), line)
        ),
        unusual=F.count_if("unusual"),
    )
    fast_path_df = materialized.filter("NOT unusual").drop("unusual")
    if not totals["unusual"]:
        return fast_path_df
    fallback_df = (
        materialized.filter("unusual")
        .select("line", _fallback_parse(schema).alias("verdict"))
        .select("line", "verdict.*")
    )
    return fast_path_df.unionByName(materialize(_parse(fallback_df, schema, shapes)))


def infer_schema(spark: SparkSession, path: str) -> str:
    """Return the DDL schema that Spark infers from all parseable lines in the files at ``path``."""
    return (
        spark.read.options(**UNLIMITED_LENGTH_OPTIONS)
        .json(path, mode="DROPMALFORMED", allowSingleQuotes=False)
        .schema.toDDL()
    )


def _parse(df: DataFrame, schema: str | None, shapes: bool) -> DataFrame:
    """For each valid row, derive ``shape`` from the ``line`` column and parse ``record`` from the ``plain`` column."""
    is_valid = F.isnull("reason")
    if shapes:
        df = df.withColumn("shape", F.when(is_valid, json_shape("line")))
    if schema:
        options = {
            "columnNameOfCorruptRecord": "_misfit",
            "allowNonNumericNumbers": "false",
            **UNLIMITED_LENGTH_OPTIONS,
        }
        record = F.from_json(
            F.when(is_valid, F.col("plain")), f"{schema}, _misfit string", options
        )
        reason = F.when(F.isnotnull("record._misfit"), "misfit").otherwise(
            F.col("reason")
        )
        df = df.withColumn("record", evaluate_once(record))
        df = df.withColumns(
            {"reason": reason, "record": F.col("record").dropFields("_misfit")}
        )
    return df.drop("plain")


def _fallback_parse(schema: str | None) -> Column:
    """Parse ``line`` in Python, returning a rejection ``reason`` or, in ``plain``, JSON conformed to the schema."""
    target_schema = StructType.fromDDL(schema) if schema else StructType()
    # Numbers are held as strings with this prefix so that they round-trip without losing precision.
    number_prefix = uuid.uuid4().hex

    def serialize(value: object, ensure_ascii: bool) -> str:
        return re.sub(
            f'"{number_prefix}([^"]*)"',
            r"\1",
            json.dumps(value, ensure_ascii=ensure_ascii, separators=(",", ":")),
        )

    def conform_to_type(value: object, data_type: DataType) -> object:
        match value, data_type:
            case dict(), StructType():
                return {
                    field.name: conform_to_type(value.get(field.name), field.dataType)
                    for field in data_type
                }
            case dict(), MapType():
                return {
                    key: conform_to_type(item, data_type.valueType)
                    for key, item in value.items()
                }
            case list(), ArrayType():
                return [
                    conform_to_type(element, data_type.elementType) for element in value
                ]
            case str(), StringType():
                return value.removeprefix(number_prefix)
            case dict() | list(), StringType():
                return serialize(value, ensure_ascii=False)
        return value

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_line(line: bytes) -> tuple[str | None, str | None]:
        try:
            record = json.loads(
                line.decode(),
                parse_int=number_prefix.__add__,
                parse_float=number_prefix.__add__,
                parse_constant=reject_constant,
            )
            return None, serialize(
                conform_to_type(record, target_schema), ensure_ascii=True
            )
        except ValueError:
            return "malformed", None
        except RecursionError:
            return "too_deep", None

    def parse_batch(lines: pa.Array) -> pa.Array:
        results = map(parse_line, lines.cast(pa.large_binary()).to_pylist())
        return pa.array(
            results, pa.struct({"reason": pa.string(), "plain": pa.string()})
        )

    return apply_in_batches(
        lambda: parse_batch, "reason string, plain string", 1024, "line"
    )
