"""The malformed records in these tests are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starwharf.operators.normalize import normalize
from starwharf.operators.records import parse_records
from starwharf.plans.landing import landing_quarantine
from starwharf.sales import RAW_TABLES
from starwharf.schema import MONEY, Field, TableSpec
from starwharf.sources.dataset import Dataset, filter_table_records
from starwharf.sources.landing import (
    preview_lines,
    read_landing,
    read_lines,
    write_landing,
)
from starwharf.sources.scratch import scratch_dir
from starwharf.warehouse import Warehouse
from tests.odd_tables import TEXTS, csv_line
from tests.support import assert_rows_equal

ITEMS_SPEC = TableSpec(
    "items",
    (
        Field("n", "int", required=True),
        Field("name", max_length=3),
        Field("price", MONEY),
        Field("day", "date"),
    ),
    keys=("n",),
)
NOTES_SPEC = TableSpec("notes", (Field("a"), Field("b")), keys=())

EXPECTED_REJECTION_REASONS = {
    '"1","a""b","-0.50","2024-02-29"': None,
    '"-007","🚂🚂🚂","99999999.99","0001-01-01"': None,
    '"1",""",""","",""': None,
    '"1","a\\","",""': None,
    "": "format",
    '"1","a",""': "format",
    '"1","a","","",""': "format",
    '1,"a","",""': "format",
    '"1", "a","",""': "format",
    '"1","a"b","",""': "format",
    '"1","a","","': "format",
    '"1","a","",""\n': "format",
    '"1","a\r","",""': "format",
    '"","toolong","x",""': "required",
    '"+1","","",""': "type",
    '" 1","","",""': "type",
    '"1.0","","",""': "type",
    '"١","","",""': "type",
    '"1 ","","",""': "type",
    '"2147483648","toolong","",""': "type",
    '"1","","1.5",""': "type",
    '"1","",".50",""': "type",
    '"1","","100000000.00",""': "type",
    '"1","","","2023-02-29"': "type",
    '"1","","","2024-2-9"': "type",
    '"1","","","0000-01-01"': "type",
    '"1","","","2024-02-09 00:00"': "type",
    '"1","abc ","",""': "length",
}


def test_rejection_reason_is_first_failed_check(frame):
    parsed_df = parse_records(
        frame("csv_line string", *zip(EXPECTED_REJECTION_REASONS)), ITEMS_SPEC
    )
    assert (
        dict(parsed_df.select("csv_line", "reason").collect())
        == EXPECTED_REJECTION_REASONS
    )


def test_valid_records_are_cast_to_schema_types(frame):
    valid_df = parse_records(
        frame("csv_line string", *zip(EXPECTED_REJECTION_REASONS)), ITEMS_SPEC
    ).filter("reason IS NULL")
    assert_rows_equal(
        valid_df.select(ITEMS_SPEC.columns),
        [
            (1, 'a"b', Decimal("-0.50"), date(2024, 2, 29)),
            (-7, "🚂🚂🚂", Decimal("99999999.99"), date(1, 1, 1)),
            (1, '","', None, None),
            (1, "a\\", None, None),
        ],
    )


def test_landing_file_matches_expected_bytes(frame, tmp_path):
    schema = f"a string, b string, c string, d string, e {MONEY}, f date, g binary"
    row = (
        'a"b,c\\',
        " x\r\ny ",
        None,
        "",
        Decimal("95.70"),
        date(2024, 1, 2),
        b"\xff" * 61,
    )
    write_landing(frame(schema, row), str(tmp_path / "batch"))
    (csv_file,) = (tmp_path / "batch").glob("*.csv")
    assert csv_file.read_bytes() == (
        b'"a","b","c","d","e","f","g"\r\n"a""b,c\\"," x  y ","","","95.70","2024-01-02","'
        + b"/" * 81
        + b'w=="\r\n'
    )


@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text('",\\ \r\na'))))
@example(
    [
        *zip(TEXTS, reversed(TEXTS)),
        ("a", "b"),
        (None, None),
        ('"",' * 200_000, "x" * 1_000_000),
    ]
)
def test_round_trip_of_arbitrary_text(spark, frame, rows):
    path = scratch_dir(spark, "landing")
    write_landing(frame(NOTES_SPEC.ddl, *rows), path)
    expected = [
        [(text or "").replace("\r", " ").replace("\n", " ") or None for text in row]
        for row in rows
    ]
    assert_rows_equal(read_landing(spark, path, NOTES_SPEC), expected)


def test_only_first_line_is_header_when_file_spans_partitions(
    spark, configure, tmp_path
):
    lines = [csv_line((n, "b")) for n in range(200)]
    (tmp_path / "one.csv").write_text("\n".join(["First,Second", *lines]))
    (tmp_path / "none.csv").write_text("")
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    assert_rows_equal(read_lines(spark, str(tmp_path)), zip(lines))
    assert preview_lines(spark, str(tmp_path)) == ["First,Second", *lines[:4]]


def test_invalid_record_raises_even_on_count(spark, tmp_path):
    Path(tmp_path, "batch.csv").write_text(
        '"n","name","price","day"\r\n"1","a","ten",""\r\n'
    )
    with pytest.raises(PySparkException, match="fails the type check"):
        read_landing(spark, str(tmp_path), ITEMS_SPEC).count()


def test_normalize_is_type_based_time_zone_independent_and_idempotent(frame, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    end_of_day = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    schema = "`a.b` timestamp, `c``d` timestamp_ntz, date string, n int"
    df = frame(schema, (end_of_day.replace(tzinfo=UTC), end_of_day, "\r\n\t", 1))
    expected = [("1969-12-31", "1969-12-31", "  \t", 1)]
    assert_rows_equal(normalize(df), expected)
    assert_rows_equal(normalize(normalize(df)), expected)
    assert normalize(df).columns == df.columns


def test_every_record_is_either_staged_or_quarantined(spark, odd_dir, tmp_path):
    quarantine_counts = dict(
        landing_quarantine(spark, odd_dir, str(tmp_path))
        .groupBy("table_name")
        .count()
        .collect()
    )
    for name, spec in RAW_TABLES.items():
        record_count = filter_table_records(
            Dataset(spark, odd_dir)["landed_lines"], spec
        ).count()
        assert (
            Warehouse(spark, str(tmp_path)).staging(name).count()
            + quarantine_counts[name]
            == record_count
        )
