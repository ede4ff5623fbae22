"""Jobs for producing schema reports, text exports and typed tables from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.jobs.output import job_output
from tallyloom.operators.json_schema import json_schema_report
from tallyloom.runtime.paths import check_paths
from tallyloom.sources.json_lines import (
    UNLIMITED_LENGTH_OPTIONS,
    infer_schema,
    read_json_lines,
)


def describe_json(spark: SparkSession, records: str) -> DataFrame:
    """List every field path in a JSON Lines dataset with its type."""
    check_paths(spark, [records])
    return json_schema_report(read_json_lines(spark, records, shapes=True))


def export_json_field(
    spark: SparkSession, records: str, output: str, field: str = "text"
) -> DataFrame:
    """Export one top-level field from every record in a JSON Lines dataset as text.

    Writes ``schema``, ``rejects`` and ``export``. The export has one line ``{"<field>": <string or null>}``
    per record, which preserves nulls and embedded line breaks.
    """
    with job_output(spark, output, records) as out:
        schema = StructType().add(field, "string").toDDL()
        lines_df = read_json_lines(spark, records, schema, shapes=True)
        out.start(lambda: json_schema_report(lines_df).write.json(out.path("schema")))
        out.quarantine(lines_df.filter("reason IS NOT NULL").select("line", "reason"))
        lines_df.filter("reason IS NULL").select("record.*").write.json(
            out.path("export"), ignoreNullFields=False
        )
        return spark.read.options(**UNLIMITED_LENGTH_OPTIONS).json(
            out.path("export"), schema
        )


def load_json(
    spark: SparkSession, records: str, output: str, schema: str | None = None
) -> DataFrame:
    """Load JSON Lines with a DDL or inferred schema, quarantining lines that do not conform.

    Writes ``records`` and ``rejects``.
    """
    with job_output(spark, output, records) as out:
        lines_df = read_json_lines(
            spark, records, schema or infer_schema(spark, records)
        )
        out.quarantine(lines_df.filter("reason IS NOT NULL").select("line", "reason"))
        return out.table(
            "records", lines_df.filter("reason IS NULL").select("record.*")
        )
