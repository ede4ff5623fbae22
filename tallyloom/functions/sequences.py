"""Padding, attention masks and label alignment for fixed-length model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for positions excluded from losses and metrics.
IGNORE_INDEX = -100


def pad_sequence(
    values: Column | str, length: int, pad_value: int | None = 0
) -> Column:
    """Truncate or right-pad an array to exactly ``length`` elements."""
    return F.concat(
        F.slice(values, 1, length),
        F.array_repeat(F.lit(pad_value), length - F.size(values)),
    )


def attention_mask(values: Column | str, length: int) -> Column:
    """Return a mask with 1 for each element of ``values``, regardless of its value, and 0 for padding."""
    return pad_sequence(F.array_repeat(F.lit(1), F.size(values)), length)


def align_labels(word_ids: Column | str, word_labels: Column | str) -> Column:
    """Assign each subword the label of its word. Positions without a word get ``IGNORE_INDEX``."""
    return F.transform(
        word_ids,
        lambda word_id: F.coalesce(F.get(word_labels, word_id), F.lit(IGNORE_INDEX)),
    )
