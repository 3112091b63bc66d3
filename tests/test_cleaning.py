from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starwharf.operators.cleaning import (
    clean_and_deduplicate,
    keep_first_per_key,
    keep_last_per_key,
)
from starwharf.operators.constraints import conform
from starwharf.schema import MONEY, Field, TableSpec
from starwharf.warehouse.star import with_line_total
from tests.support import assert_rows_equal, sort_rows

SCHEMA = "key int, a int, b int"
LINES_SCHEMA = f"quantityordered int, priceeach {MONEY}"
CODES_SPEC = TableSpec(
    "codes",
    (Field("n", "int", required=True), Field("code", max_length=2)),
    keys=("n",),
)

small = st.sampled_from([None, 1, 2])


@given(st.lists(st.tuples(small, small, small), max_size=12))
def test_deduplication_keeps_first_row_per_key_and_is_idempotent(frame, rows):
    expected = {
        row[0]: row for row in reversed(sort_rows(rows)) if row[0] is not None
    }.values()
    deduplicated_df = clean_and_deduplicate(
        frame(SCHEMA, *rows), ["key"], ["key", "a", "b"]
    )
    assert_rows_equal(deduplicated_df, expected)
    assert_rows_equal(
        clean_and_deduplicate(deduplicated_df, ["key"], deduplicated_df.columns),
        expected,
    )


def test_explicit_sort_order_takes_precedence_over_column_order(frame):
    df = frame(SCHEMA, (1, 1, None), (1, 2, 5), (1, 3, 4))
    assert_rows_equal(keep_first_per_key(df, ["key"], ["b"]), [(1, 3, 4)])
    assert_rows_equal(keep_last_per_key(df, ["key"], ["b"]), [(1, 1, None)])


def test_line_totals(frame):
    order_lines = frame(
        LINES_SCHEMA,
        (30, Decimal("136.00")),
        (-1, Decimal("99999999.99")),
        (None, Decimal("1.00")),
        (2, None),
    )
    expected_totals = [Decimal("4080.00"), Decimal("-99999999.99"), None, None]
    assert_rows_equal(
        with_line_total(order_lines).select("totalprices"), zip(expected_totals)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_total_overflow_raises(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="does not fit"):
        with_line_total(frame(LINES_SCHEMA, (2, Decimal("50000000.00")))).collect()


def test_conform_casts_by_name_and_measures_length_in_code_points(frame):
    df = conform(
        frame("code string, other int, n string", ("🚂🚂", 0, "7")), CODES_SPEC
    )
    assert df.dtypes == [("n", "int"), ("code", "string")]
    assert_rows_equal(df, [(7, "🚂🚂")])


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ((None, "a"), "codes.n is required"),
        ((2**31, "a"), "does not fit int"),
        ((1, "abc"), "is too long"),
    ],
)
def test_constraint_violation_raises_even_on_count(frame, row, message):
    with pytest.raises(PySparkException, match=message):
        conform(frame("n bigint, code string", row), CODES_SPEC).count()
