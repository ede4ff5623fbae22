"""Licence detection by matching digests of canonicalized text, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.reuse import evaluate_once
from tallyloom.llm.frames import materialize_with_size, text_or_empty
from tallyloom.llm.identity import with_row_identity
from tallyloom.llm.license_texts import (
    EQUIVALENT_PHRASES,
    EQUIVALENT_SPELLINGS,
    build_reference_texts,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.runtime.parallel import repartition_small_scan
from tallyloom.runtime.small import create_local_df

# Indentation and comment markers at the start of a line.
LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
# A wrapped sentence may also begin with "copyright", so a copyright symbol, year or placeholder must follow.
COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d\[<{])|\(c\) *+\d{4}|©)[^\n]*+"
)
RIGHTS_RESERVED_PATTERN = rf"(?:\n{LINE_PREFIX_PATTERN}all rights reserved)?"
CLAUSE_NUMBER_PATTERN = r"\(?(?:\d\d?|[a-z])[.)][ \t]"
BOILERPLATE_PATTERN = rf"(?md)^{LINE_PREFIX_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}{RIGHTS_RESERVED_PATTERN}|{CLAUSE_NUMBER_PATTERN})"


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's ``key``, canonical text ``digest``, and detected ``license`` and ``notices``.

    Matching ignores case, punctuation, whitespace, copyright lines and clause numbers, and normalizes spelling.
    ``license`` is the licence matching the entire text, or null. ``notices`` is a sorted list of licences matching an
    entire paragraph or line; mentions within a sentence do not count. ``catalog`` has the columns ``license`` and
    ``text``, and replaces the built-in one. If licences share a canonical text, the name that sorts first is used.

    Null text is treated as empty, and text without letters or digits matches nothing. Each input row produces one
    output row, even with a null or duplicate key. Empty input returns an empty result.
    """
    if catalog is None:
        catalog = create_local_df(
            docs.sparkSession, build_reference_texts(), "license string, text string"
        )
    hashed = catalog.select(
        "license", _digest(_canonicalize_lines("text")).alias("digest")
    )
    lookup = (
        hashed.filter(F.col("digest") != _digest(F.lit("")))
        .groupBy("digest")
        .agg(F.min("license").alias("name"))
    )

    rows = repartition_small_scan(
        with_row_identity(
            docs.select(key, text).toDF("id", "text"), "row", "id", "text"
        )
    )
    canonical = rows.select(
        "row", evaluate_once(_canonicalize_lines("text")).alias("lines")
    )
    parts = F.array_remove(
        F.concat(F.split("lines", "\n\n"), F.split("lines", "\n")), ""
    )
    segments = canonical.select(
        "row", F.posexplode(F.concat(F.array("lines"), parts)).alias("at", "unit")
    )
    digests = segments.select(
        "row",
        (F.col("at") == 0).alias("entire"),
        _digest(F.col("unit")).alias("digest"),
    )

    is_full_text = F.col("entire")
    matched = lookup_join(
        digests, materialize_with_size(lookup), "digest", "left"
    ).filter(is_full_text | F.col("name").isNotNull())
    results = matched.groupBy("row").agg(
        F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.min(F.when(is_full_text, F.col("name"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~is_full_text, F.col("name")))).alias(
            "notices"
        ),
    )
    return results.select(F.col("row.id").alias(key), "digest", "license", "notices")


def _canonicalize_lines(text: str) -> Column:
    """Strip boilerplate, normalize case and spelling, and keep only letters, digits and line feeds."""
    lines = F.regexp_replace(F.lower(text_or_empty(text)), BOILERPLATE_PATTERN, "")
    alphanumeric = F.regexp_replace(
        _normalize_spelling(lines, {"&": "and"}), r"[^\p{L}\p{N}\n]++", ""
    )
    return _normalize_spelling(alphanumeric, EQUIVALENT_SPELLINGS)


def _digest(lines: Column) -> Column:
    """Return the SHA-256 digest of canonical text, ignoring line breaks."""
    return F.sha2(_normalize_spelling(lines, {"\n": "", **EQUIVALENT_PHRASES}), 256)


def _normalize_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for variant, spelling in spellings.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return text
