"""Test running aggregates, allocation, periods and sampling against Python references, with groups split into blocks."""

from collections import Counter, deque
from datetime import date, timedelta
from decimal import Decimal
from math import ceil
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import desc, expr, rand

from starwharf.operators.allocation import allocate_in_order
from starwharf.operators.periods import merge_periods
from starwharf.operators.running import (
    exact_medians,
    with_global_row_number,
    with_running_aggregates,
)
from starwharf.operators.sampling import stratified_sample
from starwharf.plans.audits import audit_sample_orders
from tests.support import assert_rows_equal, connect_duckdb

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_sum_and_max_over_preceding_rows(frame):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n, rng.choice([None, -3, 0, n]))
        for n in range(300)
    ]
    expected = []
    for group, n, value in rows:
        preceding = [v for g, m, v in rows if g == group and m > n and v is not None]
        expected.append((group, n, value, sum(preceding), max(preceding, default=None)))
    result = with_running_aggregates(
        frame("g string, n int, v int", *rows),
        [desc("n")],
        ["g"],
        {"s": "v"},
        {"m": "v"},
    )
    assert_rows_equal(result, expected)


def test_global_row_numbers_are_contiguous_with_max_records_per_file(spark, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "7"})
    assert_rows_equal(
        with_global_row_number(spark.range(500), [desc("id")], "position"),
        [(500 - n, n) for n in range(500)],
    )


def test_exact_medians_per_group(frame):
    groups = {
        "one": [5],
        "two": [1, 4],
        "ties": [1, 1, 2, 2],
        "tied middle": [1, 2, 2, 9],
        "many": range(101),
    }
    df = frame(
        "g string, v int",
        *((name, value) for name, values in groups.items() for value in values),
    )
    assert_rows_equal(
        exact_medians(df, ["g"], "v"),
        [(name, len(v), float(median(v))) for name, v in groups.items()],
    )


def test_allocation_matches_fifo_reference(frame):
    rng = Random(2)
    supply = [
        (rng.choice([1, 1, 1, 2, 3]), n, rng.choice([1, 5, 10, 200]))
        for n in range(120)
    ]
    demand = [
        (rng.choice([1, 1, 1, 2, 4]), n, rng.choice([1, 5, 10, 150]))
        for n in range(120)
    ]
    demand_queues = {
        key: deque([n, due] for k, n, due in demand if k == key) for key in (1, 2, 3)
    }
    expected = []
    for key, item, remaining in supply:
        while remaining and demand_queues[key]:
            allocated = min(remaining, demand_queues[key][0][1])
            expected.append((key, item, demand_queues[key][0][0], allocated))
            remaining, demand_queues[key][0][1] = (
                remaining - allocated,
                demand_queues[key][0][1] - allocated,
            )
            if not demand_queues[key][0][1]:
                demand_queues[key].popleft()
        if remaining:
            expected.append((key, item, None, remaining))
    schema = "key int, item int, amount bigint"
    assert_rows_equal(
        allocate_in_order(frame(schema, *supply), frame(schema, *demand), ["key"]),
        expected,
    )


def test_nested_period_does_not_split_merged_period(frame):
    def make_period(start_offset: int, end_offset: int, count: int = 1) -> tuple:
        return (
            1,
            date(2024, 1, 1) + timedelta(start_offset),
            date(2024, 1, 1) + timedelta(end_offset),
            count,
        )

    rows = [
        make_period(0, 30),
        make_period(2, 2),
        make_period(37, 37),
        make_period(45, 45),
        make_period(45, 46),
    ]
    merged_df = merge_periods(
        frame("key int, first_date date, last_date date, n int", *rows), ["key"], 7
    )
    assert_rows_equal(merged_df, [make_period(0, 37, 3), make_period(45, 46, 2)])


def test_stratified_sample_is_exact_uniform_and_independent_of_row_order(spark):
    df = spark.range(30_000).withColumn(
        "g", expr("CASE WHEN id < 1 THEN 'a' WHEN id >= 52 THEN 'b' END")
    )
    sample = stratified_sample(df, ["g"], "id", Decimal("0.02")).collect()
    for group, size in {"a": 1, None: 51, "b": 29_948}.items():
        draws = sorted(
            (row.draw_no, row.stratum_size) for row in sample if row.g == group
        )
        assert draws == [(draw_no, size) for draw_no in range(1, ceil(size / 50) + 1)]
    assert len({row.id for row in sample}) == len(sample)
    assert 0.4 < sum(row.id < 15_000 for row in sample) / len(sample) < 0.6
    assert_rows_equal(
        stratified_sample(df.orderBy(rand(3)), ["g"], "id", Decimal("0.02")), sample
    )


def test_audit_sample_covers_every_status_and_year(spark, odd_dir):
    orders = (
        connect_duckdb(odd_dir)
        .sql("SELECT status, year(orderdate), ordernumber, orderdate FROM src_orders")
        .fetchall()
    )
    sample = audit_sample_orders(spark, odd_dir).collect()
    assert {row[:2]: row.stratum_size for row in sample} == Counter(
        order[:2] for order in orders
    )
    assert {(*row[:2], *row[4:]) for row in sample} <= set(orders)
