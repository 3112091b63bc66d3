"""Reports on shipping, the order backlog and stock."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit, trunc, when

from starwharf.functions.money import amount, safe_divide
from starwharf.operators.periods import date_spine, daily_active_totals
from starwharf.plans import sql_parts as sql
from starwharf.sales import VOIDED
from starwharf.sources.dataset import SOURCE_DATE, Dataset


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late shipments and days to ship per country and quarter.

    The median and 90th percentile are exact. They are computed from a histogram of whole days, which
    avoids sorting each country's orders.
    """
    data = Dataset(spark, data_dir)
    group_cols = ["country", "order_quarter"]
    histogram_df = (
        data["src_orders"]
        .join(data["src_customers"], "customernumber", "left")
        .withColumn("order_quarter", trunc("orderdate", "quarter"))
        .groupBy(*group_cols, datediff("shippeddate", "orderdate").alias("days"))
        .agg(
            count("*").alias("orders"),
            count("shippeddate").alias("shipped"),
            count_if(col("shippeddate") > col("requireddate")).alias("late"),
        )
    )
    window = Window.partitionBy(group_cols)
    shipped_totals = {
        "within": F.sum("shipped").over(window.orderBy("days")),
        "of": F.sum("shipped").over(window),
    }

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("within") >= percent * col("of"), col("days")))

    return (
        histogram_df.withColumns(shipped_totals)
        .groupBy(group_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("shipped").alias("shipped_count"),
            F.sum("late").alias("late_count"),
            safe_divide(expr("sum(days * shipped)"), F.sum("shipped")).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


SHIPPING_PERFORMANCE_SQL = """
    SELECT country, date_trunc('quarter', orderdate)::date AS order_quarter, count(*) AS order_count,
           count(shippeddate) AS shipped_count, count(*) FILTER (shippeddate > requireddate) AS late_count,
           avg(shippeddate - orderdate) AS mean_days, quantile_disc(shippeddate - orderdate, 0.5) AS median_days,
           quantile_disc(shippeddate - orderdate, 0.9) AS p90_days
    FROM src_orders LEFT JOIN src_customers USING (customernumber) GROUP BY ALL
"""


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of unshipped orders, and the number that are overdue."""
    data = Dataset(spark, data_dir)
    backlog_interval_sql = """stack(2, orderdate, 1, 0, amount, greatest(orderdate, requireddate + 1), 0, 1, NULL)
                              AS (first_day, waiting_orders, overdue_orders, waiting_value)"""
    orders_df = data.valued_orders().filter(col("status") != VOIDED)
    intervals_df = orders_df.selectExpr(backlog_interval_sql, "shippeddate AS end_day")
    backlog_df = daily_active_totals(
        intervals_df, date_spine(data["src_orders"], "orderdate")
    )
    return backlog_df.withColumn("waiting_value", amount("waiting_value"))


DAILY_ORDER_BACKLOG_SQL = f"""
    SELECT calendar_day, count(ordernumber) AS waiting_orders,
           count(*) FILTER (requireddate < calendar_day) AS overdue_orders,
           coalesce(sum(amount), 0) AS waiting_value
    FROM {sql.ORDER_DATE_SPINE}
    LEFT JOIN (FROM {sql.ORDERS_WITH_AMOUNT} WHERE status <> '{VOIDED}')
         ON orderdate <= calendar_day AND coalesce(shippeddate, DATE 'infinity') > calendar_day
    GROUP BY calendar_day
"""


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SOURCE_DATE,
    lookback_days: int = 90,
    min_cover_days: int = 30,
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the last `lookback_days`.

    stock_state is "out" if there is no stock, "idle" if there are no net sales in the lookback window,
    "short" if cover is below `min_cover_days`, and "covered" otherwise.
    """
    data = Dataset(spark, data_dir)
    is_recent = datediff(lit(as_of), "orderdate").between(0, lookback_days - 1)
    sales_df = (
        data.order_lines()
        .groupBy("productcode")
        .agg(
            F.sum(when(is_recent, col("quantityordered"))).alias("recent_units"),
            F.max("orderdate").alias("last_sold"),
        )
    )
    stock = col("quantityinstock").cast("bigint")
    units_sold = col("recent_units")
    state = (
        when(stock <= 0, "out")
        .when(units_sold <= 0, "idle")
        .when(stock * lookback_days < units_sold * min_cover_days, "short")
        .otherwise("covered")
    )
    return (
        data["src_products"]
        .select("productcode", "quantityinstock")
        .join(sales_df, "productcode", "left")
        .fillna({"recent_units": 0})
        .withColumns(
            {
                "cover_days": when(units_sold > 0, stock * lookback_days / units_sold),
                "stock_state": state,
            }
        )
    )


STOCK_COVER_SQL = f"""
    SELECT productcode, quantityinstock,
           coalesce(sum(quantityordered) FILTER (DATE '{SOURCE_DATE}' - orderdate BETWEEN 0 AND 89), 0)::bigint
               AS recent_units,
           max(orderdate) AS last_sold,
           if(recent_units > 0, quantityinstock::bigint * 90 / recent_units, NULL) AS cover_days,
           CASE WHEN quantityinstock <= 0 THEN 'out' WHEN recent_units <= 0 THEN 'idle'
                WHEN 3 * quantityinstock::bigint < recent_units THEN 'short' ELSE 'covered' END AS stock_state
    FROM src_products LEFT JOIN {sql.ORDER_LINES} USING (productcode) GROUP BY 1, 2
"""
