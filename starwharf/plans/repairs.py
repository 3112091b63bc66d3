"""Repair jobs for what routine loads miss: late-arriving orders, deleted products, backfills and inferred members."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from starwharf.functions.dates import month_start
from starwharf.operators.cleaning import drop_null_keys
from starwharf.operators.upsert import OUTCOME_COLUMN, UpsertOutcome
from starwharf.plans import sql_parts as sql
from starwharf.sales import DIM_CUSTOMERS, ORDERS, PRODUCTS
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, SOURCE_DATE, Dataset
from starwharf.sources.partitioned import PartitionedFolder
from starwharf.sources.scratch import materialize, scratch_dir
from starwharf.sources.table import StoredTable
from starwharf.warehouse import INCREMENTAL, Warehouse, extract_table, load_table
from starwharf.warehouse.repairs import (
    add_inferred_members,
    backfill_months,
    sync_snapshot,
)
from starwharf.warehouse.star import clean_customers


def lookback_reload_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback_days: int = 45,
    watermark: date = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Reload orders from `lookback_days` before the watermark to capture late-arriving orders and status changes.

    Returns the stored raw table with each row's upsert outcome: inserted, changed or unchanged.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.raw("orders").start_with(dataset["raw_orders"])
    warehouse.control.seed({"orders": watermark})
    extract_table(
        dataset, warehouse, "orders", INCREMENTAL, lookback_days=lookback_days
    )
    load_table(warehouse, "orders")
    orders = (
        warehouse.raw("orders")
        .read_with_outcome()
        .withColumnRenamed(OUTCOME_COLUMN, "outcome")
    )
    return orders.replace(UpsertOutcome.KEPT, UpsertOutcome.UNCHANGED, subset="outcome")


_RECENT_ORDERS = sql.as_landed(
    f"(FROM src_orders WHERE orderdate > DATE '{RAW_ZONE_WATERMARK}' - 45)",
    ORDERS.fields,
)
LOOKBACK_RELOAD_ORDERS_SQL = f"""
    SELECT * REPLACE (if(outcome = 'kept', 'unchanged', outcome) AS outcome)
    FROM {sql.upserted('raw_orders', _RECENT_ORDERS, ORDERS)}
"""


def sync_deleted_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taken_on: date = SOURCE_DATE,
) -> DataFrame:
    """Apply a full source snapshot to a copy of the raw products, soft-deleting those missing from the source."""
    dataset = Dataset(spark, data_dir)
    table = StoredTable(
        spark,
        out_dir or scratch_dir(spark, "products"),
        f"{PRODUCTS.ddl}, deleted_on date",
    )
    table.start_with(dataset["raw_products"].withColumn("deleted_on", lit(None)))
    sync_snapshot(table, dataset["src_products"], PRODUCTS.keys, taken_on)
    return table.read()


SYNC_DELETED_PRODUCTS_SQL = f"""
    SELECT * EXCLUDE (outcome), if(outcome = 'kept', DATE '{SOURCE_DATE}', NULL) AS deleted_on
    FROM {sql.upserted('raw_products', 'src_products', PRODUCTS)}
"""


def backfill_orderdetails_quarter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Backfill `months` from the source into a month-partitioned copy of the raw order lines.

    `<out_dir>/data` is plain Parquet with one directory per month. Other partitions are not rewritten.
    """
    dataset = Dataset(spark, data_dir)
    raw_lines = dataset["raw_orderdetails"].withColumn(
        "order_month", month_start("orderdate")
    )
    table = PartitionedFolder(
        spark, out_dir or scratch_dir(spark, "lines"), raw_lines.schema, "order_month"
    )
    table.start_with(raw_lines)
    backfill_months(table, dataset.extract("orderdetails"), "orderdate", months)
    return table.read()


BACKFILL_ORDERDETAILS_QUARTER_SQL = f"""
    SELECT *, date_trunc('month', orderdate)::date AS order_month
    FROM (FROM raw_orderdetails WHERE (orderdate BETWEEN '2024-01-01' AND '2024-03-31') IS NOT TRUE
          UNION ALL FROM {sql.DATED_LINES} WHERE orderdate BETWEEN '2024-01-01' AND '2024-03-31')
"""


def inferred_customer_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the customer dimension, adding inferred members for customers that appear only in orders.

    Returns each member's `inferred` flag, order count and first order date. On a later run, a late-arriving
    customer record replaces its inferred member.
    """
    dataset = Dataset(spark, data_dir)
    orders = drop_null_keys(dataset["raw_orders"], ORDERS.keys)
    path = out_dir or scratch_dir(spark, "customers")
    dimension = StoredTable(
        spark, path, f"{DIM_CUSTOMERS.ddl}, inferred boolean", DIM_CUSTOMERS.keys
    )
    known_customers = clean_customers(dataset["raw_customers"]).withColumn(
        "inferred", lit(False)
    )
    dimension.upsert(materialize(known_customers), DIM_CUSTOMERS.keys)
    add_inferred_members(dimension, orders, "customernumber")
    order_stats = orders.groupBy("customernumber").agg(
        count_distinct("ordernumber").alias("order_count"),
        F.min("orderdate").alias("first_orderdate"),
    )
    members = dimension.read().select("customernumber", "inferred")
    return members.join(order_stats, "customernumber", "left").fillna(
        {"order_count": 0}
    )


INFERRED_CUSTOMER_MEMBERS_SQL = """
    SELECT customernumber, bool_and(ordernumber IS NOT NULL) AS inferred,
           count(DISTINCT ordernumber) AS order_count, min(orderdate) AS first_orderdate
    FROM (SELECT customernumber, ordernumber, orderdate FROM raw_orders WHERE ordernumber IS NOT NULL
          UNION ALL SELECT customernumber, NULL, NULL FROM raw_customers)
    WHERE customernumber IS NOT NULL GROUP BY ALL
"""
