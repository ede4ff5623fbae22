"""Deterministic random values derived from a seed and row key, independent of row order, partitioning and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_sort_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a hash string that sorts keys in pseudorandom order. Different salts give independent orderings."""
    return F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *key_cols))


def sort_key_bucket(order: Column | str, num_buckets: int) -> Column:
    """Map a :func:`random_sort_key` value to one of ``num_buckets`` equally likely range buckets, indexed from 0."""
    return F.shiftright(
        F.conv(F.substring(order, 1, 8), 16, 10).cast("bigint") * num_buckets, 32
    ).cast("int")


def random_below(
    upper_bound: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform random integer in ``[0, upper_bound)``, derived from 60 hash bits."""
    return (
        F.conv(F.substring(random_sort_key(seed, salt, *key_cols), 1, 15), 16, 10).cast(
            "bigint"
        )
        % upper_bound
    )
