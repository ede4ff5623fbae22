"""Column expressions for encoding class labels and assigning dataset splits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _class_names_array(class_names: Sequence[str]) -> Column:
    return F.lit(list(class_names)).cast("array<string>")


def label_name(class_index: Column | str, class_names: Sequence[str]) -> Column:
    """Return the class name for a zero-based index, or null if the index is unknown."""
    return F.get(_class_names_array(class_names), class_index)


def label_code(name: Column, class_names: Sequence[str]) -> Column:
    """Return the zero-based index for a class name, or null if the name is unknown."""
    return (
        F.nullif(F.array_position(_class_names_array(class_names), name), F.lit(0)) - 1
    ).cast("int")


def binarize_label(label: Column, negative_label: int = 1) -> Column:
    """Map ``negative_label`` to 0 and all other labels to 1, preserving nulls."""
    return (label != negative_label).cast("int")


def assign_split(usage: Column, train_value: str = "Training") -> Column:
    """Return 'train' if ``usage`` equals ``train_value``, and 'test' for anything else, including null."""
    return F.when(usage.eqNullSafe(train_value), "train").otherwise("test")
