"""Build vocabularies and label indexes as DataFrames, and use them to encode token arrays."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.batches import regroup_like
from tallyloom.operators.joins import Sized, limit_to_broadcast_budget, lookup_join
from tallyloom.operators.ranking import with_position
from tallyloom.runtime.small import create_local_df
from tallyloom.runtime.storage import materialize

# Orderings for indexing class labels, expressed as sort keys over the output of token_counts.
LABEL_ORDERS = {
    "appearance": ["first_seen"],
    "frequency": ["-n", "first_seen"],
    "name": ["token"],
}
MAX_LABELS = 1_000_000
# Up to this many rows, a map literal is the fastest lookup.
MAX_LITERAL_ROWS = 64


def token_counts(
    df: DataFrame,
    tokens: Column | str,
    key_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count tokens across all arrays, returning ``token, n`` for each ``by`` group.

    If a numeric row key ``key_col`` is given, also return ``first_seen``, which orders tokens by the key and
    then the position of their first occurrence.
    """
    tokens_df = df.select(
        *by,
        *([key_col] if key_col else []),
        F.posexplode_outer(tokens).alias("place", "token"),
    )
    aggs = [F.count("*").alias("n")]
    if key_col:
        # Pack key and position into one number; min() over a struct would make Spark sort every occurrence.
        aggs.append(
            F.min(
                F.col(key_col).cast("decimal(19, 0)") * (2**31 - 1) + F.col("place")
            ).alias("first_seen")
        )
    return tokens_df.filter("token IS NOT NULL").groupBy(*by, "token").agg(*aggs)


def build_vocabulary(
    df: DataFrame,
    tokens: Column | str,
    special_tokens: Sequence[str],
    ties_by: str | None = None,
) -> DataFrame:
    """Return ``token_id, token, n`` for the special tokens, followed by all tokens in descending frequency.

    Special tokens are numbered from 0 and have ``n = 0``. Ties are broken by code point order, or by first
    occurrence in the order of the row key ``ties_by`` if given.
    """
    sort_keys = [F.desc("n"), "first_seen" if ties_by else "token"]
    ranked_df = with_position(
        token_counts(df, tokens, ties_by),
        sort_keys,
        name="token_id",
        start=len(special_tokens),
    )
    special_rows = [
        (token_id, token, 0) for token_id, token in enumerate(special_tokens)
    ]
    return ranked_df.select("token_id", "token", "n").union(
        create_local_df(
            df.sparkSession, special_rows, "token_id bigint, token string, n bigint"
        )
    )


def token_ids(vocab_df: DataFrame) -> DataFrame:
    """Convert a vocabulary to a lookup table for :func:`encode_tokens`.

    Special tokens are excluded so that matching input text is not encoded with a reserved id.
    """
    return vocab_df.filter("n > 0").select("token", "token_id", "n")


def index_labels(
    df: DataFrame, labels: Column | str, key_col: str, group_col: str
) -> DataFrame:
    """Count the class labels in arrays and assign a zero-based index for each ordering in ``LABEL_ORDERS``.

    Returns ``label, n, by_appearance, by_frequency, by_name`` per value of ``group_col``. The window functions
    process one row per label, and exceeding ``MAX_LABELS`` raises an error. Use :func:`build_vocabulary` for
    unbounded token sets.
    """
    index_cols = [
        (
            F.row_number().over(
                Window.partitionBy(group_col).orderBy(*map(F.expr, sort_keys))
            )
            - 1
        ).alias(f"by_{order}")
        for order, sort_keys in LABEL_ORDERS.items()
    ]
    counts_df = token_counts(df, labels, key_col, [group_col]).limit(MAX_LABELS + 1)
    limit_error = F.raise_error(f"expected at most {MAX_LABELS:,} labels")
    validated_df = counts_df.filter(
        F.when(F.monotonically_increasing_id() == MAX_LABELS, limit_error).otherwise(
            True
        )
    )
    return validated_df.select(
        group_col, F.col("token").alias("label"), "n", *index_cols
    )


def encode_tokens(
    df: DataFrame,
    key_col: str,
    tokens: Column | str,
    lookup_df: DataFrame,
    output_col: str,
    unknown: object = None,
) -> DataFrame:
    """Add an ``output_col`` array with each token's value from ``lookup_df`` (``token, value, n``), in order.

    Out-of-vocabulary tokens map to ``unknown``. Arrays are encoded map-side using as much of the lookup table as
    fits the broadcast budget, most frequent tokens (by ``n``) first. Only the remaining tokens are joined to the
    full table, and only the rows containing them are shuffled, on the unique key ``key_col``.
    """
    lookup = Sized.measure(lookup_df.toDF("_token", "_value", "_n"))
    value_type = lookup.frame.schema["_value"].dataType
    fallback = F.lit(unknown).cast(value_type)
    if lookup.rows <= MAX_LITERAL_ROWS and lookup.fits:
        entries = [
            F.lit(item) for row in lookup.frame.drop("_n").collect() for item in row
        ]
        mapping = F.create_map(*entries).cast(
            f"map<string, {value_type.simpleString()}>"
        )
        token_array = F.coalesce(tokens, F.array())
        return df.withColumn(
            output_col,
            F.transform(
                token_array, lambda token: F.coalesce(mapping[token], fallback)
            ),
        )

    broadcast_values = _lookup_tokens(tokens, limit_to_broadcast_budget(lookup, "_n"))
    if lookup.fits:
        return df.withColumn(
            output_col,
            F.transform(broadcast_values, lambda value: F.coalesce(value, fallback)),
        )

    partial_df = materialize(
        df.select(
            "*", F.coalesce(tokens).alias("_tokens"), broadcast_values.alias("_values")
        )
    )
    has_misses = F.exists("_values", F.isnull)
    misses_df = partial_df.select(
        key_col, "_tokens", F.posexplode("_values").alias("place", "found")
    ).filter("found IS NULL")
    resolved_df = lookup_join(
        misses_df.select(key_col, "place", F.get("_tokens", "place").alias("_token")),
        lookup,
        "_token",
        "left",
    )
    patch = F.struct("place", F.coalesce("_value", fallback).alias("value"))
    entries = F.transform(
        "_values", lambda value, pos: F.struct(pos.alias("place"), value.alias("value"))
    )
    merged = F.sort_array(
        F.concat(
            F.filter(entries, lambda entry: entry["value"].isNotNull()), "_patches"
        )
    )
    patched_df = partial_df.filter(has_misses).join(
        resolved_df.groupBy(key_col).agg(F.collect_list(patch).alias("_patches")),
        key_col,
    )
    encoded_df = partial_df.filter(~has_misses).unionByName(
        patched_df.withColumn("_values", merged["value"]).drop("_patches")
    )
    return encoded_df.withColumn(output_col, F.col("_values")).drop(
        "_tokens", "_values"
    )


def _lookup_tokens(tokens: Column | str, lookup_df: DataFrame) -> Column:
    """Map each token to its value, or null if missing. The caller must check that ``lookup_df`` can be broadcast."""
    broadcast_table = lookup_df.sparkSession.sparkContext.broadcast(
        lookup_df.drop("_n").toArrow()
    )

    @F.arrow_udf(f"array<{dict(lookup_df.dtypes)['_value']}>")
    def lookup_batch(batch: pa.Array) -> pa.Array:
        keys, values = (
            column.combine_chunks() for column in broadcast_table.value.columns
        )
        return regroup_like(values.take(pc.index_in(batch.flatten(), keys)), batch)

    return lookup_batch(tokens)
