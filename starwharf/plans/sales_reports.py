"""Sales reports. Orders of every status are included, and returns count as negative sales."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    month,
    row_number,
    when,
    year,
)

from starwharf.functions.dates import month_start
from starwharf.functions.money import (
    AMOUNT,
    amount,
    line_value,
    safe_divide,
    sum_or_zero,
)
from starwharf.operators.cleaning import clean_and_deduplicate
from starwharf.operators.joins import lookup_join
from starwharf.operators.running import with_running_aggregates
from starwharf.plans import sql_parts as sql
from starwharf.sales import ORDERDETAILS, ORDERS, PRODUCTS
from starwharf.sources.dataset import Dataset
from starwharf.sources.partitioned import PartitionedFolder
from starwharf.sources.scratch import scratch_dir

log = logging.getLogger(__name__)

_LINE_COLUMNS = [*ORDERDETAILS.keys, "orderlinenumber", "quantityordered", "priceeach"]

_ENRICHED_LINES = f"""(
    FROM {sql.ORDER_LINES}
    LEFT JOIN src_customers USING (customernumber) LEFT JOIN src_products USING (productcode))"""


def wide_sales_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all order lines with customer and product attributes as a denormalized table partitioned by month.

    Reporting tools read `<out_dir>/data` as plain Parquet, and a rerun overwrites it. Returns the exported table.
    """
    dataset = Dataset(spark, data_dir)
    # Join customers to orders rather than order lines to avoid an extra shuffle of the largest table.
    orders = dataset["src_orders"].join(
        dataset["src_customers"], "customernumber", "left"
    )
    sales = (
        dataset["src_orderdetails"]
        .join(dataset["src_products"], "productcode", "left")
        .join(orders, "ordernumber")
        .select(
            *ORDERDETAILS.keys,
            month_start("orderdate").alias("order_month"),
            *("orderdate", "status", "customernumber", "customername", "country"),
            *("productname", "productline", "productvendor", "quantityordered"),
            line_value().cast(AMOUNT).alias("revenue"),
            line_value(col("priceeach") - col("buyprice"))
            .cast(AMOUNT)
            .alias("line_margin"),
        )
    )
    export = PartitionedFolder(
        spark, out_dir or scratch_dir(spark, "export"), sales.schema, "order_month"
    )
    export.replace(sales)
    log.info("the export is in %s", export.data.path)
    return export.read().select(sales.columns)


WIDE_SALES_EXPORT_SQL = f"""
    SELECT ordernumber, productcode, date_trunc('month', orderdate)::date AS order_month, orderdate, status,
           customernumber, customername, country, productname, productline, productvendor, quantityordered,
           {sql.LINE_VALUE} AS revenue, revenue - quantityordered::decimal(20) * buyprice AS line_margin
    FROM {_ENRICHED_LINES}
"""


def monthly_productline_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per product line year over year, reading directly from the uncleaned raw zone.

    Deduplication uses an explicit sort order, so the report is deterministic. Order lines with an
    unknown month or product line are grouped under null.
    """
    dataset = Dataset(spark, data_dir)
    lines = clean_and_deduplicate(
        dataset["raw_orderdetails"], ORDERDETAILS.keys, _LINE_COLUMNS
    )
    orders = clean_and_deduplicate(
        dataset["raw_orders"], ORDERS.keys, ["ordernumber", "orderdate"]
    )
    products = clean_and_deduplicate(
        dataset["raw_products"], PRODUCTS.keys, ["productcode", "productline"]
    )
    order_totals = (
        lookup_join(lines, products, PRODUCTS.keys)
        .groupBy("ordernumber", "productline")
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value"))
    )
    monthly_totals = (
        order_totals.join(orders, "ordernumber", "left")
        .groupBy(month_start("orderdate").alias("order_month"), "productline")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("order_count"),
            sum_or_zero("value").alias("revenue"),
        )
    )
    month_index = year("order_month") * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy("productline").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_year_revenue = when(
        isnotnull("order_month"), F.max("revenue").over(prior_year_window)
    )
    return monthly_totals.withColumn("revenue_year_before", prior_year_revenue)


MONTHLY_PRODUCTLINE_REVENUE_SQL = f"""
    WITH monthly AS (
        SELECT date_trunc('month', orderdate)::date AS order_month, productline, count(*) AS line_count,
               count(DISTINCT ordernumber) AS order_count, coalesce(sum({sql.LINE_VALUE}), 0) AS revenue
        FROM {sql.cleaned(ORDERDETAILS, _LINE_COLUMNS)}
        LEFT JOIN {sql.cleaned(ORDERS, ['ordernumber', 'orderdate'])} USING (ordernumber)
        LEFT JOIN {sql.cleaned(PRODUCTS, ['productcode', 'productline'])} USING (productcode)
        GROUP BY ALL)
    SELECT m.*, e.revenue AS revenue_year_before
    FROM monthly m LEFT JOIN monthly e
         ON e.productline IS NOT DISTINCT FROM m.productline AND e.order_month = m.order_month - INTERVAL 1 YEAR
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and distinct customers by every combination of country, product line and year.

    `rolled_up` is the grouping ID (country = 4, product line = 2, year = 1), which distinguishes subtotals from
    null values. Lines are pre-aggregated per customer to shrink the input to the cube's eight grouping sets.
    """
    dataset = Dataset(spark, data_dir)
    return (
        dataset.order_lines()
        .join(dataset["src_products"], "productcode", "left")
        .groupBy("customernumber", "productline", year("orderdate").alias("order_year"))
        .agg(count("*").alias("lines"), F.sum(line_value()).alias("value"))
        .join(dataset["src_customers"], "customernumber", "left")
        .cube("country", "productline", "order_year")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            count_distinct("customernumber").alias("customer_count"),
            sum_or_zero("value").alias("revenue"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


REVENUE_CUBE_SQL = f"""
    SELECT grouping(country, productline, order_year) AS rolled_up, country, productline, order_year,
           count(*) AS line_count, count(DISTINCT customernumber) AS customer_count,
           sum({sql.LINE_VALUE}) AS revenue
    FROM (SELECT *, year(orderdate) AS order_year FROM {_ENRICHED_LINES})
    GROUP BY CUBE (country, productline, order_year) HAVING count(*) > 0
"""


def top_products_per_line(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by revenue for each product line and year."""
    dataset = Dataset(spark, data_dir)
    rank_window = Window.partitionBy("productline", "order_year").orderBy(
        desc("revenue"), "productcode"
    )
    return (
        dataset.order_lines()
        .groupBy("productcode", year("orderdate").alias("order_year"))
        .agg(
            F.sum("quantityordered").alias("units"),
            sum_or_zero(line_value()).alias("revenue"),
        )
        .join(dataset["src_products"], "productcode")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select(
            "productline",
            "order_year",
            "sales_rank",
            "productcode",
            "productname",
            "units",
            "revenue",
        )
    )


TOP_PRODUCTS_PER_LINE_SQL = f"""
    SELECT productline, order_year,
           row_number() OVER (PARTITION BY productline, order_year ORDER BY revenue DESC, productcode)
               AS sales_rank,
           productcode, productname, units, revenue
    FROM (SELECT productcode, year(orderdate) AS order_year, sum(quantityordered)::bigint AS units,
                 sum({sql.LINE_VALUE}) AS revenue
          FROM {sql.ORDER_LINES} GROUP BY ALL)
    JOIN src_products USING (productcode)
    QUALIFY sales_rank <= 10
"""


def vendor_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and the discount from list price per vendor and product line."""
    dataset = Dataset(spark, data_dir)
    revenue = col("revenue")
    cost = col("total_cost")
    list_value = col("list_value")
    return (
        dataset["src_orderdetails"]
        .join(dataset["src_products"], "productcode")
        .groupBy("productvendor", "productline")
        .agg(
            sum_or_zero(line_value()).alias("revenue"),
            sum_or_zero(line_value("buyprice")).alias("total_cost"),
            sum_or_zero(line_value("msrp")).alias("list_value"),
            count_if(col("priceeach") < col("buyprice")).alias("below_cost_lines"),
        )
        .withColumn("margin_rate", safe_divide(revenue - cost, revenue))
        .withColumn("discount_rate", safe_divide(list_value - revenue, list_value))
    )


VENDOR_MARGIN_SQL = f"""
    SELECT productvendor, productline, sum({sql.LINE_VALUE}) AS revenue,
           sum(quantityordered::decimal(20) * buyprice) AS total_cost,
           sum(quantityordered::decimal(20) * msrp) AS list_value,
           count(*) FILTER (priceeach < buyprice) AS below_cost_lines,
           (revenue - total_cost)::double / nullif(revenue, 0) AS margin_rate,
           (list_value - revenue)::double / nullif(list_value, 0) AS discount_rate
    FROM src_orderdetails JOIN src_products USING (productcode) GROUP BY 1, 2
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with a running total and an ABC class.

    A product is class A if higher-ranked products account for less than 80% of total positive revenue, and
    class B if less than 95%. The rest, including products without positive revenue, are class C.
    """
    dataset = Dataset(spark, data_dir)
    product_sales = (
        dataset["src_orderdetails"]
        .groupBy("productcode")
        .agg(F.sum(line_value()).alias("sold"))
    )
    products = dataset["src_products"].join(product_sales, "productcode", "left")
    positive_revenue = greatest("revenue", lit(0))
    ranked = with_running_aggregates(
        products.select("productcode", amount("sold").alias("revenue")),
        order_by=[desc("revenue"), "productcode"],
        sums={"better_products": lit(1), "better_revenue": positive_revenue},
    )
    abc_class = """CASE WHEN revenue <= 0 THEN 'C'
                        WHEN 100 * better_revenue < 80 * all_revenue THEN 'A'
                        WHEN 100 * better_revenue < 95 * all_revenue THEN 'B' ELSE 'C' END"""
    return ranked.withColumn(
        "all_revenue", ranked.agg(sum_or_zero(positive_revenue)).scalar()
    ).select(
        "productcode",
        "revenue",
        (col("better_products") + 1).alias("sales_rank"),
        amount(col("better_revenue") + positive_revenue).alias("running_revenue"),
        expr(abc_class).alias("abc_class"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""
    SELECT productcode, revenue, row_number() OVER w AS sales_rank, sum(earned) OVER w AS running_revenue,
           CASE WHEN revenue <= 0 THEN 'C'
                WHEN 100 * (running_revenue - earned) < 80 * sum(earned) OVER () THEN 'A'
                WHEN 100 * (running_revenue - earned) < 95 * sum(earned) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM (SELECT productcode, coalesce(sum({sql.LINE_VALUE}), 0) AS revenue, greatest(revenue, 0) AS earned
          FROM src_products LEFT JOIN src_orderdetails USING (productcode) GROUP BY 1)
    WINDOW w AS (ORDER BY revenue DESC, productcode)
"""
