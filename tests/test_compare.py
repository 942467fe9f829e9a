"""Check that the comparison helpers used by the other tests detect differences."""

from math import nan

import pyarrow as pa
import pytest

from tests.compare import assert_rows, assert_same

ROWS = [(1, "a", 0.3), (1, "a", 0.3), (2, None, nan)]


def test_ignores_row_order_and_floating_point_error():
    assert_rows([(2, None, float("nan")), (1, "a", 0.1 + 0.2), (1, "a", 0.3)], ROWS)


@pytest.mark.parametrize(
    "changed",
    [
        (2, None, nan),
        (1, "a", 0.3000001),
        (1, "a", None),
        (1, "a", nan),
        (1, "b", 0.3),
        (1, None, 0.3),
    ],
)
def test_detects_changed_row(changed):
    with pytest.raises(AssertionError):
        assert_rows([changed, *ROWS[1:]], ROWS)


def test_detects_missing_duplicate_row():
    with pytest.raises(AssertionError):
        assert_rows(ROWS[1:], ROWS)


def test_detects_column_type_mismatch():
    with pytest.raises(AssertionError):
        assert_same(pa.table({"n": pa.array([1], pa.int32())}), pa.table({"n": [1]}))
