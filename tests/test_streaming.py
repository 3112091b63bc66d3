from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starwharf.plans import streams
from starwharf.sources.table import StoredTable
from starwharf.streaming.totals import OrderSessionizer
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


def inject_failure_after_writes(
    monkeypatch: pytest.MonkeyPatch, num_writes: int
) -> None:
    """Fail the job right after `num_writes` table commits, before Spark commits the micro-batch."""
    original_publish = StoredTable._publish
    write_counter = count(1)

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        if next(write_counter) == num_writes:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(StoredTable, "_publish", publish_then_fail)


@pytest.mark.parametrize(
    ("job", "statement", "writes"),
    [
        pytest.param(
            streams.stream_load_orders, streams.STREAM_LOAD_ORDERS_SQL, 3, id="orders"
        ),
        pytest.param(
            streams.stream_fact_sales, streams.STREAM_FACT_SALES_SQL, 3, id="fact"
        ),
        pytest.param(
            streams.stream_dq_monitor, streams.STREAM_DQ_MONITOR_SQL, 3, id="quality"
        ),
        pytest.param(
            streams.stream_sliding_line_revenue,
            streams.STREAM_SLIDING_LINE_REVENUE_SQL,
            4,
            id="sliding",
        ),
        pytest.param(
            streams.stream_order_bursts, streams.STREAM_ORDER_BURSTS_SQL, 2, id="bursts"
        ),
        pytest.param(
            streams.stream_customer_balance,
            streams.STREAM_CUSTOMER_BALANCE_SQL,
            2,
            id="balance",
        ),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, job, statement, writes
):
    inject_failure_after_writes(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), statement, odd_dir)


def test_dedup_emits_one_intact_input_row_per_key(
    spark, odd_dir, tmp_path, monkeypatch, as_if_large
):
    inject_failure_after_writes(monkeypatch, 2)
    with pytest.raises(StreamingQueryException):
        streams.stream_dedup_orderdetails(spark, odd_dir, str(tmp_path))
    output_rows = [
        tuple(row)
        for row in streams.stream_dedup_orderdetails(
            spark, odd_dir, str(tmp_path)
        ).collect()
    ]
    input_rows = {
        row
        for row in connect_duckdb(odd_dir).sql("FROM raw_orderdetails").fetchall()
        if None not in row[:2]
    }
    assert set(output_rows) <= input_rows
    assert sorted(row[:2] for row in output_rows) == sorted(
        {row[:2] for row in input_rows}
    )


def test_late_order_merges_two_sessions_in_running_stream(spark, frame, tmp_path):
    schema = "customernumber bigint, orderdate date"
    input_dir = str(tmp_path / "inbox")

    def write_orders(*days: int) -> None:
        frame(schema, *((1, date(2024, 1, day)) for day in days)).write.parquet(
            input_dir, "append"
        )

    write_orders(1, 15)
    job = OrderSessionizer(spark)
    query = job.start(spark.readStream.schema(schema).parquet(input_dir))
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        write_orders(8)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [(1, date(2024, 1, 1), date(2024, 1, 15), 3)])


def test_very_late_order_rewrites_only_file_of_affected_session(
    spark, frame, as_if_large
):
    schema = "customernumber bigint, orderdate date"
    job = OrderSessionizer(spark)
    job.apply(
        frame(
            schema,
            *(
                (customer, date(2024, month, 1))
                for customer in (1, 2)
                for month in range(1, 13)
            )
        ),
        0,
    )
    files_before = set(job.read().inputFiles())
    job.apply(frame(schema, (1, date(2024, 1, 3)), (2, date(2025, 1, 1))), 1)
    assert (len(files_before), len(files_before - set(job.read().inputFiles()))) == (
        8,
        1,
    )
    assert_rows_equal(
        job.read().filter("order_count > 1"),
        [(1, date(2024, 1, 1), date(2024, 1, 3), 2)],
    )
    assert job.read().count() == 25
