"""Parsers for three edge-list dialects, and text readers and writers for graph analysis results."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.reuse import evaluate_once
from tallyloom.sources.text import read_lines, write_lines

# A dialect is a regex whose two capture groups are the node IDs. All run in time linear in the line length.
# Match the first two digit sequences separated only by spaces or tabs, anywhere in the line. Signs are ignored.
FIRST_PAIR_PATTERN = r"(?<!\d)(\d++)[ \t]++(\d++)"
# Match the first two space- or tab-delimited fields, both optionally signed integers.
WHITESPACE_FIELDS_PATTERN = r"\A[ \t]*+([+-]?\d++)[ \t]++([+-]?\d++)(?:[ \t]|\z)"


def delimited_fields_pattern(sep: str = " ") -> str:
    """Return the regex for headerless, unquoted files in which every occurrence of ``sep`` ends a field."""
    return rf"\A([+-]?\d++){re.escape(sep)}([+-]?\d++)(?:{re.escape(sep)}|\z)"


def parse_edge_lines(
    lines_df: DataFrame, dialect: str = FIRST_PAIR_PATTERN
) -> DataFrame:
    """Parse each ``line``, adding its ``status`` and, if it has a valid pair, the node IDs ``u`` and ``v``.

    The status is the first match among 'blank', 'comment', 'no_pair', 'overflow' (an ID exceeds 64
    bits), 'self_loop' and 'edge'.
    """
    extracted_fields = F.struct(
        F.expr(r"left(trim(LEADING ' \t' FROM line), 1)").alias("opening"),
        F.regexp_extract("line", dialect, 1).alias("u"),
        F.regexp_extract("line", dialect, 2).alias("v"),
    )
    status_expr = """
        CASE WHEN found.opening = '' THEN 'blank'
             WHEN found.opening = '#' THEN 'comment'
             WHEN found.u = '' THEN 'no_pair'
             WHEN u IS NULL OR v IS NULL THEN 'overflow'
             WHEN u = v THEN 'self_loop'
             ELSE 'edge' END AS status"""
    return (
        lines_df.withColumn("found", evaluate_once(extracted_fields))
        .selectExpr(
            "*", "try_cast(found.u AS BIGINT) AS u", "try_cast(found.v AS BIGINT) AS v"
        )
        .selectExpr("*", status_expr)
        .select(
            *lines_df.columns,
            "status",
            *(
                F.expr(
                    f"IF(status IN ('edge', 'self_loop'), {endpoint}, NULL) AS {endpoint}"
                )
                for endpoint in "uv"
            ),
        )
    )


def read_edge_list(
    spark: SparkSession, path: str, dialect: str = FIRST_PAIR_PATTERN
) -> DataFrame:
    """Read edge-list files as ``line, status, u, v``."""
    return parse_edge_lines(read_lines(spark, path), dialect)


def write_triangles(
    triangles_df: DataFrame,
    path: str,
    sep: str = " ",
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write one line of three node IDs per triangle, with no header. Use ``single_file`` only for small results."""
    output_df = triangles_df.select("a", "b", "c")
    (output_df.repartition(1) if single_file else output_df).write.csv(
        path, mode=mode, sep=sep
    )


def read_triangles(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read triangles written by :func:`write_triangles`."""
    return spark.read.csv(path, "a bigint, b bigint, c bigint", sep=sep)


def write_summary(
    summary_df: DataFrame, triangles_path: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write the triangle output path, followed by a ``name: value`` line per column of a single-row summary."""
    lines = [
        F.concat_ws(": ", F.lit(name.replace("_", " ")), name)
        for name in summary_df.columns
    ]
    write_lines(
        summary_df,
        F.explode(F.array(F.lit(f"output: {triangles_path}"), *lines)),
        path,
        mode,
    )


def write_degree_ranking(
    ranking_df: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write a line such as ``* node 4 degree 5`` per node; the star marks a heavy one."""
    line = F.expr(
        "concat_ws(' ', IF(is_heavy, '*', ' '), 'node', node, 'degree', degree)"
    )
    write_lines(ranking_df, line, path, mode)


def write_stages(stages_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each row as its stage followed by ``name=value`` pairs, such as ``heavy_edges a=1 b=4``."""
    fields = [
        F.concat(F.lit(f"{name}="), name)
        for name in stages_df.columns
        if name != "stage"
    ]
    write_lines(stages_df, F.concat_ws(" ", "stage", *fields), path, mode)
