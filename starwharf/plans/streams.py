"""Streaming jobs, each run by replaying full tables in several batches with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans import sql_parts as sql
from starwharf.sales import FACT_SALES, ORDERDETAILS, ORDERS, VOIDED
from starwharf.sources.dataset import Dataset
from starwharf.streaming.ingest import StreamDeduplicator, RecordLoader, SalesFact
from starwharf.streaming.replay import replay
from starwharf.streaming.totals import (
    CustomerBalances,
    OrderSessionizer,
    QualityMonitor,
    SlidingRevenue,
)


def stream_load_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the current state of each order from landed records that may arrive out of order."""
    return replay(
        RecordLoader(spark, ORDERS, out_dir), Dataset(spark, data_dir)["landed_lines"]
    )


STREAM_LOAD_ORDERS_SQL = f"""
    WITH records AS {sql.sound_records(ORDERS)}
    SELECT ordernumber, a.orderdate, z.requireddate, z.shippeddate, z.status, z.comments, a.customernumber
    FROM (SELECT DISTINCT ON (ordernumber) * FROM records ORDER BY batch_date, file_id, line_no) a
    JOIN (SELECT DISTINCT ON (ordernumber) * FROM records ORDER BY batch_date DESC, file_id DESC, line_no DESC) z
    USING (ordernumber)
"""


def stream_fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the sales fact table from separate order header and order line streams, regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    return replay(
        SalesFact(spark, out_dir), dataset["src_orders"], dataset["src_orderdetails"]
    )


STREAM_FACT_SALES_SQL = f"""
    SELECT {', '.join(FACT_SALES.columns)}
    FROM (SELECT *, {sql.LINE_VALUE} AS totalprices FROM src_orderdetails)
    LEFT JOIN src_orders USING (ordernumber)
"""


def stream_dedup_orderdetails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of raw order lines, dropping null keys and emitting the first arrival per key."""
    return replay(
        StreamDeduplicator(spark, ORDERDETAILS, out_dir),
        Dataset(spark, data_dir)["raw_orderdetails"],
    )


def stream_dq_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute data quality metrics per order date over a stream of raw order lines."""
    return replay(
        QualityMonitor(spark, out_dir), Dataset(spark, data_dir)["raw_orderdetails"]
    )


STREAM_DQ_MONITOR_SQL = """
    SELECT orderdate, count(*) AS row_count,
           count(*) FILTER (ordernumber IS NULL OR productcode IS NULL) AS null_key_rows,
           count(*) FILTER (copy_no = 2) AS repeated_keys,
           count(*) FILTER (quantityordered < 0) AS negative_quantity_rows,
           count(*) FILTER (priceeach <= 0) AS nonpositive_price_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY orderdate, ordernumber, productcode) AS copy_no
          FROM raw_orderdetails)
    GROUP BY orderdate
"""


def stream_sliding_line_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate a stream of raw order lines into sales per product line, using four-week windows sliding weekly."""
    dataset = Dataset(spark, data_dir)
    return replay(
        SlidingRevenue(spark, dataset["src_products"], out_dir),
        dataset["raw_orderdetails"],
    )


STREAM_SLIDING_LINE_REVENUE_SQL = f"""
    SELECT window_start, productline, count(*) AS line_count, sum(quantityordered)::bigint AS units,
           sum({sql.LINE_VALUE}) AS revenue
    FROM (SELECT *, date_trunc('week', orderdate)::date - unnest([0, 7, 14, 21]) AS window_start
          FROM (SELECT DISTINCT * FROM raw_orderdetails WHERE COLUMNS(*) IS NOT NULL))
    LEFT JOIN src_products USING (productcode)
    GROUP BY ALL
"""


def stream_order_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize a stream of orders by customer, starting a new session after a gap of more than seven days."""
    return replay(
        OrderSessionizer(spark, out_dir), Dataset(spark, data_dir)["src_orders"]
    )


STREAM_ORDER_BURSTS_SQL = """
    SELECT customernumber, min(orderdate) AS first_date, max(orderdate) AS last_date, count(*) AS order_count
    FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY customernumber ORDER BY orderdate) AS burst
          FROM (SELECT *, orderdate - lag(orderdate) OVER (PARTITION BY customernumber ORDER BY orderdate) AS gap
                FROM src_orders))
    GROUP BY customernumber, burst
"""


def stream_customer_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each customer's balance against the credit limit over streams of order lines and payments."""
    dataset = Dataset(spark, data_dir)
    job = CustomerBalances(
        spark, dataset["src_orders"], dataset["src_customers"], out_dir
    )
    return replay(job, dataset["src_orderdetails"], dataset["src_payments"])


STREAM_CUSTOMER_BALANCE_SQL = f"""
    SELECT customernumber, sum(billed) AS billed, sum(paid) AS paid, sum(billed) - sum(paid) AS balance,
           balance > any_value(creditlimit) AS over_limit
    FROM (SELECT customernumber, {sql.LINE_VALUE} AS billed, 0 AS paid FROM {sql.ORDER_LINES}
          WHERE status <> '{VOIDED}'
          UNION ALL SELECT customernumber, 0, amount FROM src_payments)
    LEFT JOIN src_customers USING (customernumber)
    GROUP BY customernumber
"""
