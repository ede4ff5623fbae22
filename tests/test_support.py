"""Tests for `assert_same_table`, the table comparison helper used throughout the test suite."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_table

COLUMNS = {"id": [1, 1, 2], "rate": [0.3, math.nan, None], "ids": [[1], [], [0] * 20]}


def test_ignores_row_order_and_float_rounding_error():
    perturbed_table = pa.table(COLUMNS | {"rate": [0.1 + 0.2, math.nan, None]})
    assert_same_table(perturbed_table.take([2, 0, 1]), pa.table(COLUMNS))


@pytest.mark.parametrize(
    "change",
    [
        {"id": [1, 2, 2]},
        {"id": pa.array([1, 1, 2], pa.int32())},
        {"rate": [0.300001, math.nan, None]},
        {"rate": [0.3, None, None]},
        {"ids": [[1], None, [0] * 20]},
        {"ids": [[1], [], [0] * 19 + [1]]},
    ],
)
def test_detects_value_and_type_mismatches(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(COLUMNS | change), pa.table(COLUMNS))
