"""History derived from the archive of landed batches, which the warehouse loses when it overwrites rows.

All plans use valid records only. Duplicate keys within a batch resolve to the last landed record.
"""

from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    struct,
)

from starwharf.functions.money import AMOUNT, line_value
from starwharf.operators.changes import extend_history, snapshot_changes
from starwharf.operators.incremental import LoadWindow
from starwharf.operators.joins import as_of_join
from starwharf.plans import sql_parts as sql
from starwharf.sales import CUSTOMERS, ORDERDETAILS, ORDERS, PRODUCTS
from starwharf.schema import Field, TableSpec
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset
from starwharf.sources.scratch import materialize_and_measure, scratch_dir
from starwharf.sources.table import StoredTable
from starwharf.warehouse.summary import MonthlySummary

TRACKED_COLUMNS = ("phone", "addressline1", "salesrepemployeenumber", "creditlimit")

CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    (
        *CUSTOMERS.pick("customernumber"),
        Field("version_no", "int"),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
        *CUSTOMERS.pick(*TRACKED_COLUMNS),
    ),
    keys=("customernumber", "version_no"),
)


def product_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive product snapshots into a change feed of inserts, updates and deletes."""
    return snapshot_changes(
        Dataset(spark, data_dir).batch_rows(PRODUCTS), PRODUCTS.keys, "batch_date"
    )


PRODUCT_SNAPSHOT_CHANGES_SQL = f"""
    WITH products AS (SELECT *, dense_rank() OVER (ORDER BY batch_date) AS n FROM {sql.batch_rows(PRODUCTS)})
    SELECT s.batch_date, coalesce(a.productcode, b.productcode) AS productcode,
           CASE WHEN a.n IS NULL THEN 'insert' WHEN b.n IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           if(change_type = 'update', {sql.matching_column_names(PRODUCTS.columns, 'a.{0} IS DISTINCT FROM b.{0}')}, NULL)
               AS changed_columns
    FROM products a FULL JOIN products b ON b.productcode = a.productcode AND b.n = a.n + 1
    JOIN (SELECT DISTINCT n, batch_date FROM products WHERE n > 1) s ON s.n = coalesce(b.n, a.n + 1)
    WHERE changed_columns IS DISTINCT FROM ''
"""


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed snapshots to the stored SCD Type 2 customer history and return it.

    A version starts whenever a tracked column changes, and is valid until the next one starts. Snapshots
    may arrive out of order.
    """
    schema = f"{CUSTOMER_HISTORY.ddl}, seen_on array<date>"
    history = StoredTable(
        spark, out_dir or scratch_dir(spark, "history"), schema, CUSTOMER_HISTORY.keys
    )
    for batch_date, snapshot in _iter_batches(
        Dataset(spark, data_dir).batch_rows(CUSTOMERS, *TRACKED_COLUMNS)
    ):
        apply_snapshot = partial(
            extend_history, snapshot=snapshot, keys=CUSTOMERS.keys, day=batch_date
        )
        history.rewrite(
            snapshot.select(*CUSTOMERS.keys),
            apply_snapshot,
            batch=batch_date.isoformat(),
        )
    return history.read().drop("seen_on")


CUSTOMER_HISTORY_SQL = f"""
    SELECT customernumber, row_number() OVER w AS version_no, batch_date AS valid_from,
           lead(batch_date) OVER w AS valid_to, {', '.join(TRACKED_COLUMNS)}
    FROM (SELECT *, row({', '.join(TRACKED_COLUMNS)}) AS tracked FROM {sql.batch_rows(CUSTOMERS)}
          QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customernumber ORDER BY batch_date))
    WINDOW w AS (PARTITION BY customernumber ORDER BY batch_date)
"""


def line_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line margins from the buy price as of the order date, falling back to the earliest known price."""
    dataset = Dataset(spark, data_dir)
    costs = dataset.batch_rows(PRODUCTS, "buyprice").withColumnRenamed(
        "batch_date", "cost_date"
    )
    costed_lines = as_of_join(
        dataset.order_lines(), costs, "productcode", at="orderdate", since="cost_date"
    )
    margin = line_value(col("priceeach") - col("buyprice")).cast(AMOUNT)
    return costed_lines.select(
        *ORDERDETAILS.keys,
        "orderdate",
        "cost_date",
        "buyprice",
        margin.alias("line_margin"),
    )


LINE_COST_AS_OF_SQL = f"""
    SELECT DISTINCT ON (ordernumber, productcode) ordernumber, productcode, orderdate, batch_date AS cost_date,
           buyprice, (priceeach - buyprice) * quantityordered::decimal(20) AS line_margin
    FROM {sql.DATED_LINES} LEFT JOIN {sql.batch_rows(PRODUCTS)} USING (productcode)
    ORDER BY batch_date > orderdate, abs(batch_date - orderdate)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive extracts of an order. A load without look-back misses these."""
    versions = Dataset(spark, data_dir).batch_rows(ORDERS, "status", "shippeddate")
    previous = lag(struct("status", "shippeddate")).over(
        Window.partitionBy("ordernumber").orderBy("batch_date")
    )
    transitions = (
        versions.withColumn("before", previous)
        .filter("before IS NOT NULL")
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("step_count"),
            count_if(isnull("before.shippeddate") & isnotnull("shippeddate")).alias(
                "newly_shipped"
            ),
        )
    )
    from_status_total = F.sum("step_count").over(Window.partitionBy("from_status"))
    return transitions.withColumn("step_share", col("step_count") / from_status_total)


ORDER_STATUS_TRANSITIONS_SQL = f"""
    WITH sightings AS {sql.batch_rows(ORDERS)}
    SELECT a.status AS from_status, b.status AS to_status, count(*) AS step_count,
           count(*) FILTER (a.shippeddate IS NULL AND b.shippeddate IS NOT NULL) AS newly_shipped,
           count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS step_share
    FROM sightings b ASOF JOIN sightings a ON a.ordernumber = b.ordernumber AND b.batch_date > a.batch_date
    GROUP BY 1, 2
"""


def monthly_summary_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mark: date = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Seed a monthly product summary from the source up to the watermark, then apply each archived batch."""
    dataset = Dataset(spark, data_dir)
    summary = MonthlySummary(spark, out_dir or scratch_dir(spark, "summary"))
    summary.apply(
        dataset.extract("orderdetails", LoadWindow("orderdate", until=mark)), date.min
    )
    for batch_date, order_lines in _iter_batches(dataset.batch_rows(ORDERDETAILS)):
        summary.apply(order_lines, batch_date)
    return summary.read()


MONTHLY_SUMMARY_UPKEEP_SQL = f"""
    WITH versions AS (
        SELECT *, DATE '-infinity' AS batch_date FROM {sql.DATED_LINES} WHERE orderdate <= '{RAW_ZONE_WATERMARK}'
        UNION ALL SELECT {', '.join(ORDERDETAILS.columns)}, batch_date FROM {sql.batch_rows(ORDERDETAILS)}),
    lines AS (
        SELECT productcode, first(orderdate ORDER BY batch_date) AS orderdate,
               last(quantityordered ORDER BY batch_date) AS quantityordered,
               last(priceeach ORDER BY batch_date) AS priceeach
        FROM versions GROUP BY ordernumber, productcode)
    SELECT date_trunc('month', orderdate)::date AS order_month, productcode, count(*) AS line_count,
           coalesce(sum(quantityordered), 0)::bigint AS units, coalesce(sum({sql.LINE_VALUE}), 0) AS revenue
    FROM lines GROUP BY ALL
"""


def _iter_batches(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield batches in date order. The archive is materialized so it is parsed once and each read skips the rest."""
    materialized, dates = materialize_and_measure(
        df.sortWithinPartitions("batch_date"), collect_set("batch_date")
    )
    for batch_date in sorted(dates):
        yield batch_date, materialized.filter(col("batch_date") == batch_date).drop(
            "batch_date"
        )
