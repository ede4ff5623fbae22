"""Helpers for wrapping small NumPy functions as vectorized Arrow UDFs.

Nested UDF calls are chained in a single Python worker, without a round trip to the JVM.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_in_batches(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    batch_size: int,
    *columns: Column | str
) -> Column:
    """Call ``func_factory`` once per task and apply the function it returns to ``columns`` in batches.

    Limiting batches to ``batch_size`` rows bounds memory use when the output is much larger than the input.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(arrays[0]), batch_size):
                yield func(*(array.slice(start, batch_size) for array in arrays))

    # Name the UDF after the function that built the column, so it is identifiable in query plans.
    apply.__name__ = func_factory.__qualname__.split(".<locals>")[0]
    return F.arrow_udf(apply, return_type)(*columns)


def to_list_array(
    rows: np.ndarray | Sequence[np.ndarray | None], dtype: type
) -> pa.ListArray:
    """Build a ``ListArray`` with one flattened list per matrix row or NumPy array. ``None`` becomes null."""
    if isinstance(rows, np.ndarray):
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows[0].size
        return pa.ListArray.from_arrays(offsets, rows.astype(dtype, copy=False).ravel())
    offsets = np.cumsum([0, *(0 if row is None else row.size for row in rows)])
    values = np.empty(offsets[-1], dtype)
    for row, start in zip(rows, offsets, strict=False):
        if row is not None:
            values[start : start + row.size].reshape(row.shape)[...] = row
    null_mask = pa.array([row is None for row in rows], pa.bool_())
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def regroup_like(values: pa.Array, lists: pa.ListArray) -> pa.ListArray:
    """Group flat ``values`` into lists with the same lengths as ``lists``. Null lists become empty lists."""
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return pa.ListArray.from_arrays(np.append(0, end_offsets), values)
