"""Test table maintenance jobs across repeated runs on the same output directory."""

from datetime import date
from decimal import Decimal
from functools import partial
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from starwharf.plans.history import customer_history, monthly_summary_upkeep
from starwharf.plans.repairs import (
    backfill_orderdetails_quarter,
    inferred_customer_members,
    sync_deleted_products,
)
from starwharf.plans.sales_reports import wide_sales_export
from starwharf.plans.star import build_dim_products
from starwharf.sales import ORDERDETAILS
from starwharf.session import run_concurrently
from starwharf.sources.table import StoredTable
from starwharf.warehouse.repairs import sync_snapshot
from starwharf.warehouse.summary import MonthlySummary
from tests.odd_tables import make_archive_rows
from tests.support import assert_rows_equal, line


@pytest.mark.parametrize(
    "job",
    [
        backfill_orderdetails_quarter,
        build_dim_products,
        customer_history,
        inferred_customer_members,
        monthly_summary_upkeep,
        sync_deleted_products,
        wide_sales_export,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = job(spark, odd_dir, str(tmp_path)).collect()
    assert_rows_equal(job(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_history_accumulates_snapshots_and_adds_version_for_reverted_value(
    spark, make_dataset, tmp_path
):
    def load_snapshots(*snapshots: tuple[int, str | None]):
        files = [
            ("customers", date(2024, 1, day), [(1, "", "", "", phone, *[None] * 8)])
            for day, phone in snapshots
        ]
        history_df = customer_history(
            spark, make_dataset(landed_lines=make_archive_rows(*files)), str(tmp_path)
        )
        return history_df.selectExpr(
            "version_no", "day(valid_from)", "day(valid_to)", "phone"
        )

    assert_rows_equal(load_snapshots((1, "a"), (2, "a")), [(1, 1, None, "a")])
    assert_rows_equal(
        load_snapshots((3, None), (4, "a")),
        [(1, 1, 3, "a"), (2, 3, 4, None), (3, 4, None, "a")],
    )


def run_in_all_arrival_orders(
    spark, job, input_dirs: list[str], out_dir: Path
) -> list[DataFrame]:
    """Return the job's final result for each permutation of `input_dirs`, replaying the first input at the end."""

    def run_permutation(index: int, ordered_dirs: tuple[str, ...]) -> DataFrame:
        return [
            job(spark, input_dir, str(out_dir / str(index)))
            for input_dir in (*ordered_dirs, ordered_dirs[0])
        ][-1]

    return run_concurrently(
        spark,
        [
            partial(run_permutation, *args)
            for args in enumerate(permutations(input_dirs))
        ],
    )


def test_late_snapshot_splits_existing_version(spark, make_dataset, tmp_path):
    def make_snapshot(day: int, *phones: str) -> str:
        customers = [
            (customer_number, "", "", "", phone, *[None] * 8)
            for customer_number, phone in enumerate(phones)
        ]
        return make_dataset(
            landed_lines=make_archive_rows(("customers", date(2024, 1, day), customers))
        )

    input_dirs = [
        make_snapshot(1, "a", "x"),
        make_snapshot(2, "b", "x", "p"),
        make_snapshot(3, "a", "y"),
    ]
    for history_df in run_in_all_arrival_orders(
        spark, customer_history, input_dirs, tmp_path
    ):
        assert_rows_equal(
            history_df.selectExpr(
                "customernumber",
                "version_no",
                "day(valid_from)",
                "day(valid_to)",
                "phone",
            ),
            [(0, 1, 1, 2, "a"), (0, 2, 2, 3, "b"), (0, 3, 3, None, "a")]
            + [(1, 1, 1, 3, "x"), (1, 2, 3, None, "y"), (2, 1, 2, None, "p")],
        )


def test_late_batch_sets_order_line_month_without_overwriting_newer_values(
    spark, make_dataset, tmp_path
):
    def make_batch(day: int, month: int, *lines: tuple) -> str:
        dated_lines = [(*row, date(2024, month, 9)) for row in lines]
        return make_dataset(
            landed_lines=make_archive_rows(
                ("orderdetails", date(2024, 7, day), dated_lines)
            )
        )

    input_dirs = [
        make_batch(1, 1, line(1, 2)),
        make_batch(2, 2, line(1, 50), line(2, 60), line(3, 1)),
        make_batch(3, 3, line(1, 2), line(2, 4)),
    ]
    for summary_df in run_in_all_arrival_orders(
        spark, monthly_summary_upkeep, input_dirs, tmp_path
    ):
        assert_rows_equal(
            summary_df.selectExpr(
                "month(order_month)", "line_count", "units", "revenue"
            ),
            [(1, 1, 2, Decimal("5.00")), (2, 2, 5, Decimal("12.50"))],
        )


@pytest.mark.parametrize("job", [backfill_orderdetails_quarter, wide_sales_export])
def test_rerun_output_is_readable_as_plain_parquet_partitioned_by_month(
    spark, odd_dir, tmp_path, job
):
    job(spark, odd_dir, str(tmp_path))
    result_df = job(spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "data")).select(result_df.columns),
        result_df.collect(),
    )
    assert (
        pq.read_table(tmp_path / "data", columns=["ordernumber"]).num_rows
        == result_df.count()
    )
    assert (
        len(list(tmp_path.glob("data/**/order_month=*")))
        == result_df.select("order_month").distinct().count()
    )


def test_late_arriving_customer_replaces_inferred_member(spark, make_dataset, tmp_path):
    orders = [(1, None, None, None, None, None, 7)]
    orders_only_dir = make_dataset(raw_orders=orders)
    with_customer_dir = make_dataset(
        raw_orders=orders, raw_customers=[(7, *[None] * 12)]
    )
    assert_rows_equal(
        inferred_customer_members(spark, orders_only_dir, str(tmp_path)),
        [(7, True, 1, None)],
    )
    assert_rows_equal(
        inferred_customer_members(spark, with_customer_dir, str(tmp_path)),
        [(7, False, 1, None)],
    )
    assert_rows_equal(
        inferred_customer_members(spark, orders_only_dir, str(tmp_path)),
        [(7, False, 1, None)],
    )


def test_soft_deleted_row_keeps_original_deletion_date_until_restored(
    spark, frame, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "key int, deleted_on date")
    for day, keys in enumerate([(1, 2, 3), (1,), (1, 3)], 1):
        sync_snapshot(table, frame("key int", *zip(keys)), ["key"], date(2024, 1, day))
    assert_rows_equal(table.read(), [(1, None), (2, date(2024, 1, 2)), (3, None)])


def test_summary_recovers_from_failure_between_table_writes(
    spark, frame, tmp_path, monkeypatch
):
    def make_batch(order_number: int, quantity: int | None, month: int):
        return frame(
            ORDERDETAILS.ddl,
            (order_number, "P1", quantity, Decimal("2.00"), 1, date(2024, month, 9)),
        )

    summary = MonthlySummary(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "add_totals", lambda *_: 1 / 0)
        summary.apply(make_batch(1, 5, month=1), date(2024, 7, 1))
    summary.apply(make_batch(2, 3, month=1), date(2024, 7, 2))
    summary.apply(make_batch(2, None, month=2), date(2024, 7, 3))
    assert_rows_equal(
        summary.read(), [(date(2024, 1, 1), "P1", 2, 5, Decimal("10.00"))]
    )
