"""Helpers for handling column names safely in arbitrary input schemas."""

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``dfs``. ``name`` must be lowercase."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so Spark accepts it even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of all columns except those containing a map, which Spark cannot hash."""
    return [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
